"""Jobs that load and maintain the customer and product dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertide.jobs.merge import merge_changes
from ordertide.operators.dimensions import (
    filter_valid_records,
    deduplicate_dimension,
    parse_customers,
    parse_products,
    rejected,
)
from ordertide.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA
from ordertide.sources.tables import Table


def load_customers(export: DataFrame, customers: Table, rejects: Table) -> None:
    """Overwrite the customer table with all valid records in an export, and `rejects` with the invalid lines."""
    parsed = parse_customers(export)
    rejects.replace(rejected(parsed))
    customers.replace(filter_valid_records(parsed))


def load_products(export: DataFrame, products: Table, rejects: Table) -> None:
    """Overwrite the product table with each product's first valid record, and `rejects` with the invalid lines."""
    parsed = parse_products(export)
    rejects.replace(rejected(parsed))
    products.replace(
        deduplicate_dimension(filter_valid_records(parsed), "product_id").select(
            *PRODUCT_SCHEMA.names, "line_no"
        )
    )


def init_customer_dimension(records: DataFrame, dimension: Table) -> None:
    """Initialize the dimension that exports are merged into with the first record of each customer."""
    dimension.replace(deduplicate_dimension(records, "customer_id"))


def merge_customers(export: DataFrame, dimension: Table) -> DataFrame:
    """Upsert a partial export into the dimension, and return the merged dimension with each customer's `action`.

    An exported record overwrites all of a customer's values, even with nulls. Customers are never deleted.
    """
    updates = deduplicate_dimension(
        filter_valid_records(parse_customers(export)), "customer_id"
    )
    compare_columns = [name for name in CUSTOMER_SCHEMA.names if name != "customer_id"]
    return merge_changes(dimension, updates, "customer_id", compare_columns).select(
        *CUSTOMER_SCHEMA.names, col("action")
    )
