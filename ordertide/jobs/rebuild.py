"""Full batch rebuilds of a layer. The existing table is replaced only if the new one passes validation."""

import dataclasses
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from ordertide.functions.numbers import SALES_TOLERANCE, is_finite
from ordertide.jobs.merge import get_corrections_table
from ordertide.operators.gold import WINDOW_DURATION, windowed_sales
from ordertide.operators.silver import (
    split_valid_and_rejected,
    filter_timestamped_orders,
    with_order_date,
)
from ordertide.sources.tables import CheckFailedError, Table


def rebuild_silver(bronze: DataFrame, silver: Table, quarantine: Table) -> None:
    """Rebuild silver from all of bronze, partitioned by `order_date`, and quarantine the rejected rows."""
    valid, rejected = split_valid_and_rejected(bronze)
    quarantine.replace(rejected)
    # Rebalancing writes one file for a small date partition and splits a large one across many tasks.
    partitioned_silver = dataclasses.replace(silver, partition_by=["order_date"])
    partitioned_silver.replace(
        with_order_date(valid).hint("rebalance", "order_date"),
        check=check_unique_orders,
    )


def quarantine_rejects(bronze: DataFrame, quarantine: Table) -> None:
    """Overwrite the quarantine table with every bronze row excluded from silver and its rejection reason."""
    _, rejected = split_valid_and_rejected(bronze)
    quarantine.replace(rejected)


def rebuild_gold(
    silver: DataFrame, gold: Table, window_size: str = WINDOW_DURATION
) -> None:
    """Rebuild gold from all of silver, including the late orders and open windows that the stream omits."""
    gold.replace(
        windowed_sales(silver, window_size),
        check=lambda written: check_gold_totals(written, silver),
    )
    if get_corrections_table(gold).exists():
        get_corrections_table(gold).replace(gold.read().limit(0))


def check_unique_orders(silver: DataFrame) -> None:
    """Raise `CheckFailedError` if any order id, including null, is duplicated."""
    duplicate_id_count = (
        silver.groupBy("order_id").count().filter(col("count") > 1).count()
    )
    if duplicate_id_count:
        raise CheckFailedError(f"{duplicate_id_count} order ids occur more than once")


def check_gold_totals(gold: DataFrame, silver: DataFrame) -> None:
    """Raise `CheckFailedError` unless gold's sales and item totals match those of silver's timestamped orders."""
    actual = _compute_totals(gold, "total_sales", "total_items")
    expected = _compute_totals(
        filter_timestamped_orders(silver), "total_amount", "quantity"
    )
    if math.isfinite(expected.sales):
        sales_match = (
            abs(actual.sales - expected.sales) <= SALES_TOLERANCE * expected.turnover
        )
    else:
        sales_match = not math.isfinite(actual.sales)
    if not sales_match or actual.quantity != expected.quantity:
        raise CheckFailedError(
            f"gold has sales of {actual.sales} and {actual.quantity} items, "
            f"but silver has {expected.sales} and {expected.quantity}"
        )


def _compute_totals(df: DataFrame, sales_column: str, items_column: str) -> Row:
    return df.agg(
        zeroifnull(F.sum(sales_column)).alias("sales"),
        zeroifnull(F.sum(when(is_finite(sales_column), F.abs(sales_column)))).alias(
            "turnover"
        ),
        zeroifnull(F.sum(items_column)).alias("quantity"),
    ).first()
