"""Recovery reports for orders that silver's cleaning rules drop or misprice.

Both reports first identify the few affected rows by `ingest_seq` in an aggregation over minimal columns,
then join back to fetch them, which avoids shuffling full bronze rows during the search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ordertide.operators.joins import lookup
from ordertide.operators.silver import (
    DEFAULTS,
    all_not_null,
    conform_to_silver,
    drop_incomplete_rows,
)
from ordertide.schemas import ORDER_FIELDS, PROVINCE_COLUMNS
from ordertide.sources.scratch import materialize


def hidden_orders(bronze: DataFrame) -> DataFrame:
    """For orders whose first record lacks geography, return the earliest duplicate that has it, conformed to silver."""
    first_seqs = _first_seqs_per_order(bronze, all_not_null(PROVINCE_COLUMNS))
    recoverable_seqs = first_seqs.filter(col("ingest_seq") > col("first_seq"))
    recovered = conform_to_silver(bronze.join(recoverable_seqs, "ingest_seq"))
    return recovered.select(
        *ORDER_FIELDS, "ingest_seq", col("first_seq").alias("hidden_by_seq")
    )


def repair_from_dimensions(
    bronze: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders whose first record lacks a price or geography, filled from the dimensions where possible."""
    is_complete = all_not_null(["price", *PROVINCE_COLUMNS])
    incomplete_seqs = _first_seqs_per_order(bronze, ~is_complete).filter(
        col("ingest_seq") == col("first_seq")
    )
    fields = [
        "order_id",
        "customer_id",
        "product_id",
        "price",
        "quantity",
        *PROVINCE_COLUMNS,
    ]
    orders = materialize(
        bronze.filter(~is_complete)
        .join(incomplete_seqs, "ingest_seq", "left_semi")
        .select(*fields)
    )

    # Region and province are replaced together or not at all, so that the pair stays consistent.
    complete_province = when(all_not_null(PROVINCE_COLUMNS), struct(*PROVINCE_COLUMNS))
    home_provinces = customers.select(
        "line_no", "customer_id", complete_province.alias("home")
    )
    list_prices = products.select(
        "line_no", "product_id", col("price").cast("double").alias("list_price")
    )
    with_province = lookup(orders, home_provinces, ["customer_id"], first_by="line_no")
    enriched = lookup(
        with_province,
        list_prices,
        ["product_id"],
        first_by="line_no",
        typical_rows=orders,
    )

    price = coalesce("price", "list_price")
    province = coalesce(complete_province, "home", struct(*PROVINCE_COLUMNS))
    filled = enriched.select(
        "order_id",
        price.alias("price"),
        (price * coalesce("quantity", lit(DEFAULTS["quantity"]))).alias("total_amount"),
        *(province[name].alias(name) for name in PROVINCE_COLUMNS),
    )
    return filled.withColumn("repaired", is_complete)


def _first_seqs_per_order(bronze: DataFrame, condition: Column) -> DataFrame:
    """Return each order's `first_seq` and the `ingest_seq` of its first record matching `condition`."""
    by_order = drop_incomplete_rows(bronze, ["order_id"]).groupBy("order_id")
    first_match = F.min(when(condition, col("ingest_seq")))
    return by_order.agg(
        F.min("ingest_seq").alias("first_seq"), first_match.alias("ingest_seq")
    ).drop("order_id")
