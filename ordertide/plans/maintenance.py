"""Loading, merging, rebuilding and recovering tables."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.text import normalize_text
from ordertide.jobs import (
    archive,
    dimensions,
    erasure,
    merge,
    rebuild,
    retention,
    warehouse,
)
from ordertide.operators.gold import GOLD_INPUT_COLUMNS, windowed_sales
from ordertide.reports import recovery
from ordertide.schemas import ORDER_FIELDS
from ordertide.sources.lake import Lake
from ordertide.sources.shop import Shop
from ordertide.streaming.replay import Deliveries, replay_gold


def customer_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer export into a typed table and quarantine invalid records."""
    lake = Lake.scratch(spark)
    customers = lake.table("customers")
    dimensions.load_customers(
        Shop(spark, data_dir).customer_export.read(),
        customers,
        lake.table("bad_customers"),
    )
    return customers.read()


def product_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product export into a lookup table with integer prices and quarantine invalid records."""
    lake = Lake.scratch(spark)
    products = lake.table("products")
    dimensions.load_products(
        Shop(spark, data_dir).product_export.read(),
        products,
        lake.table("bad_products"),
    )
    return products.read()


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the customer dimension and upsert the newer, partial export into it."""
    shop = Shop(spark, data_dir)
    customers = Lake.scratch(spark).table("customers")
    dimensions.init_customer_dimension(shop.customers.read(), customers)
    return dimensions.merge_customers(shop.customer_export.read(), customers)


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze in one batch, partitioned by order date, and quarantine rejected rows."""
    lake = Lake.scratch(spark)
    rebuild.rebuild_silver(
        Shop(spark, data_dir).bronze.read(), lake.silver, lake.table("quarantine")
    )
    return lake.silver.read().select(*ORDER_FIELDS, "order_date", "ingest_seq")


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows excluded from silver and return their rejection reasons."""
    quarantine = Lake.scratch(spark).table("quarantine")
    rebuild.quarantine_rejects(Shop(spark, data_dir).bronze.read(), quarantine)
    return quarantine.read().select("ingest_seq", "order_id", "reason", "first_seq")


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from all of silver in one batch, including late orders and open windows."""
    gold = Lake.scratch(spark).gold
    rebuild.rebuild_gold(Shop(spark, data_dir).silver.read(), gold)
    return gold.read()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize silver and insert only the new orders from the bronze load."""
    shop = Shop(spark, data_dir)
    silver = Lake.scratch(spark).silver
    silver.replace(shop.silver.read())
    return merge.merge_into_silver(shop.bronze.read(), silver).select(
        *ORDER_FIELDS, "inserted"
    )


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the delivery status table from silver and upsert later statuses from bronze."""
    shop = Shop(spark, data_dir)
    statuses = Lake.scratch(spark).table("statuses")
    merge.init_status_table(shop.silver.read(), statuses)
    return merge.merge_statuses(shop.bronze.read(), statuses)


def gold_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize silver and gold, then update only the windows affected by newly arrived orders."""
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.silver.replace(shop.silver.read())
    lake.gold.replace(windowed_sales(shop.silver.read()))
    return merge.merge_orders(shop.bronze.read(), lake.silver, lake.gold)


def gold_late_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into gold in two batches, then reconcile the windows whose late orders were dropped."""
    silver = Shop(spark, data_dir).silver.read()
    gold = Lake.scratch(spark).gold
    replay_gold(
        Deliveries.halves(silver.select("ingested_at", *GOLD_INPUT_COLUMNS)), gold
    )
    return merge.reconcile_gold(silver, gold)


def gold_tiered_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize gold and roll up its minute windows to hourly after one week and daily after four weeks."""
    gold = Lake.scratch(spark).gold
    gold.replace(windowed_sales(Shop(spark, data_dir).silver.read()))
    retention.apply_gold_retention(gold)
    return gold.read()


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as a fact table with customer, product and location dimensions, and return them joined."""
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse.publish_star_schema(
        shop.silver.read(), shop.customers.read(), shop.products.read(), lake
    )
    return warehouse.read_sales(lake)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables and archive, erase customers with a mail.invalid email, and report remaining references."""
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    stores = erasure.CustomerDataStores(
        *map(lake.table, erasure.CustomerDataStores._fields)
    )
    for name, table in stores._asdict().items():
        table.replace(getattr(shop, name).read())
    erasure_requests = shop.customers.read().filter(
        normalize_text("email").endswith("@mail.invalid")
    )
    return erasure.customer_references(
        stores, erasure.erase_customers(erasure_requests, stores)
    )


def archive_backfill_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize bronze, backfill missing orders from the archive, and return the appended rows."""
    shop = Shop(spark, data_dir)
    bronze = Lake.scratch(spark).bronze
    bronze.replace(shop.bronze.read())
    return archive.backfill_bronze(shop.archive.read(), bronze)


def archive_replay_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three layers from the archive in batch and return gold."""
    lake = Lake.scratch(spark)
    archive.replay_archive(Shop(spark, data_dir).archive.read(), lake)
    return lake.gold.read()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a few large files per hour and return the manifest."""
    return archive.compact_archive(
        Shop(spark, data_dir).archive.read(), Lake.scratch(spark).folder("compacted")
    )


def hidden_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover orders dropped from silver because their first record lacked geography that a later duplicate has."""
    return recovery.hidden_orders(Shop(spark, data_dir).bronze.read())


def order_repair_from_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices and geography from the dimensions, where silver would default to 0 or drop the order."""
    shop = Shop(spark, data_dir)
    return recovery.repair_from_dimensions(
        shop.bronze.read(), shop.customers.read(), shop.products.read()
    )
