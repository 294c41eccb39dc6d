"""A shop's data directory, containing the ten Parquet tables read by the named queries."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ordertide import schemas
from ordertide.sources.tables import ParquetFiles
from ordertide.sources.topic import FolderTopic


class Shop:
    """Exposes a data directory's tables by role. Each table is a file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        def get_table(name: str, schema: StructType) -> ParquetFiles:
            return ParquetFiles(spark, f"{folder}/{name}.parquet", schema)

        self.topic = FolderTopic(spark, f"{folder}/order_messages.parquet")
        self.bronze = get_table("bronze_orders", schemas.BRONZE_SCHEMA)
        self.updates = get_table("order_updates", schemas.BRONZE_SCHEMA)
        self.silver = get_table("order_history", schemas.SILVER_SCHEMA)
        self.requests = get_table("order_requests", schemas.ORDER_REQUEST_SCHEMA)
        self.archive = get_table("archive_lines", schemas.TEXT_LINE_SCHEMA)
        self.customers = get_table("dim_customers", schemas.CUSTOMER_DIMENSION_SCHEMA)
        self.products = get_table("dim_products", schemas.PRODUCT_DIMENSION_SCHEMA)
        self.customer_export = get_table("customer_csv", schemas.TEXT_LINE_SCHEMA)
        self.product_export = get_table("product_csv", schemas.TEXT_LINE_SCHEMA)
