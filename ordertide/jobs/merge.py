"""Incremental merges and reconciliation of stored tables."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from ordertide.functions.numbers import (
    SALES_TOLERANCE,
    sum_measures,
    total_items,
    total_sales,
)
from ordertide.operators.gold import (
    filter_orders_in_windows,
    infer_window_size,
    aggregate_by_window,
    windowed_sales,
)
from ordertide.operators.joins import prefilter
from ordertide.operators.keyed import first_per_key, exclude_known_keys
from ordertide.operators.silver import (
    clean_new_orders,
    drop_incomplete_rows,
    with_order_date,
)
from ordertide.operators.status import get_latest_statuses
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import GOLD_KEY, PROVINCE_COLUMNS
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Table


def merge_changes(
    table: Table, updates: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Upsert the updates that are new or differ in any of `compare_columns`. The key must be unique on both sides.

    Returns the merged table with `action` (inserted, updated or unchanged) and `before`, a struct
    of the compared columns' previous values (null for inserted rows). A small set of updates does
    not require shuffling the table.
    """
    compared_values = struct(*compare_columns)
    existing = table.read().withColumn("before", compared_values)
    affected = prefilter(existing.select(key, "before"), updates.select(key))
    new_or_changed = updates.join(affected, key, "left").filter(
        ~col("before").eqNullSafe(compared_values)
    )
    action = when(col("before").isNull(), "inserted").otherwise("updated")
    changes = materialize(new_or_changed.withColumn("action", action))
    if not changes.isEmpty():
        table.upsert(changes.select(*updates.columns), [key])
    return (
        existing.join(changes, key, "left_anti")
        .withColumn("action", lit("unchanged"))
        .unionByName(changes)
    )


def merge_into_silver(bronze: DataFrame, silver: Table) -> DataFrame:
    """Append a bronze batch's cleaned orders that are not yet in silver, and return silver with an `inserted` flag.

    Existing rows are neither changed nor rewritten. The append is atomic, so the merge is
    idempotent: rerunning it after a success or a failure creates no duplicates.
    """
    existing = silver.read()
    new_orders = silver.append(
        with_order_date(clean_new_orders(bronze, existing)).select(*existing.columns)
    )
    return existing.withColumn("inserted", lit(False)).unionByName(
        new_orders.withColumn("inserted", lit(True))
    )


def init_status_table(silver: DataFrame, statuses: Table) -> None:
    """Initialize the table that status updates are merged into with each silver order's initial status."""
    orders = drop_incomplete_rows(silver, ["order_id"]).select(
        "order_id", "delivery_status", "ingest_seq"
    )
    statuses.replace(
        first_per_key(orders, ["order_id"], ["ingest_seq"]).drop("ingest_seq")
    )


def merge_statuses(bronze: DataFrame, statuses: Table) -> DataFrame:
    """Upsert each order's latest status, and return the table with `previous_status` and `action`."""
    merged = merge_changes(
        statuses, get_latest_statuses(bronze), "order_id", ["delivery_status"]
    )
    previous_status = col("before.delivery_status").alias("previous_status")
    return merged.select("order_id", "delivery_status", previous_status, "action")


def merge_orders(bronze: DataFrame, silver: Table, gold: Table) -> DataFrame:
    """Append a bronze batch's new orders to silver and recompute the affected gold windows.

    Returns gold with `added_orders`. Windows are recomputed rather than incremented, and gold is written first, so a
    rerun after a failure completes both tables without double counting.
    """
    if silver.is_fed_by_stream() or gold.is_fed_by_stream():
        raise ValueError(
            f"the streams around {silver.path} would not know these orders: append them to bronze"
        )
    existing = silver.read()
    window_size = infer_window_size(gold.read())
    new_orders = materialize(
        with_order_date(clean_new_orders(bronze, existing)).select(*existing.columns)
    )
    recomputed = materialize(
        recompute_affected_windows(new_orders, existing, window_size)
    )
    if not recomputed.isEmpty():
        gold.upsert(recomputed.drop("added_orders"), GOLD_KEY)
    silver.append(new_orders)

    updated_gold = gold.read()
    gold_with_counts = updated_gold.join(
        recomputed.select(*GOLD_KEY, "added_orders"), list(GOLD_KEY), "left"
    )
    return gold_with_counts.select(
        *updated_gold.columns, zeroifnull("added_orders").alias("added_orders")
    )


def recompute_affected_windows(
    new_orders: DataFrame, silver: DataFrame, window_size: str
) -> DataFrame:
    """Recompute the gold rows affected by `new_orders`, with `added_orders`. Reads only matching dates from silver."""
    measures = [total_sales(), total_items(), count("*").alias("added_orders")]
    new_totals = materialize(
        aggregate_by_window(new_orders, window_size, PROVINCE_COLUMNS, measures)
    )
    existing_totals = windowed_sales(
        filter_orders_in_windows(silver, new_totals, window_size), window_size
    )
    grouped = new_totals.unionByName(existing_totals, allowMissingColumns=True).groupBy(
        "window_start", "window_end", *PROVINCE_COLUMNS
    )
    return grouped.agg(
        *sum_measures("total_sales", "total_items", "added_orders")
    ).filter(col("added_orders") > 0)


def reconcile_gold(silver: DataFrame, gold: Table) -> DataFrame:
    """Correct closed windows for orders that reached silver late, and return gold with a `corrected` flag.

    Windows after gold's latest are left to the stream, so this can run concurrently with it. A gold table written by a
    stream is not modified: corrections go to a single separate table, which `read_gold` applies. To check only recent
    days, pass silver filtered to start on a minute boundary.
    """
    published = read_gold(gold)
    closed_window_orders = silver.filter(
        col("timestamp") < global_aggregate(published, F.max("window_end"))
    )
    recomputed = windowed_sales(closed_window_orders, infer_window_size(published))
    published_totals = published.select(
        *GOLD_KEY, struct("total_sales", "total_items").alias("shown")
    )
    sales = col("total_sales")
    published_sales = col("shown.total_sales")
    sales_match = (sales == published_sales) | (
        F.abs(sales - published_sales) < SALES_TOLERANCE * F.abs(sales)
    )
    totals_match = (
        col("shown").isNotNull()
        & sales_match
        & (col("total_items") == col("shown.total_items"))
    )
    corrections = materialize(
        recomputed.join(published_totals, list(GOLD_KEY), "left")
        .filter(~totals_match)
        .select(*published.columns)
    )
    if not corrections.isEmpty():
        use_corrections_table = (
            gold.is_fed_by_stream() or get_corrections_table(gold).exists()
        )
        (get_corrections_table(gold) if use_corrections_table else gold).upsert(
            corrections, GOLD_KEY
        )

    unchanged = exclude_known_keys(published, corrections, GOLD_KEY).withColumn(
        "corrected", lit(False)
    )
    return unchanged.unionByName(corrections.withColumn("corrected", lit(True)))


def get_corrections_table(gold: Table) -> Table:
    """Return the table that stores corrections for a gold table written by a stream."""
    return dataclasses.replace(gold, path=f"{gold.path}_corrections", checkpoint=None)


def read_gold(gold: Table) -> DataFrame:
    """Read gold with any corrections from `reconcile_gold` applied."""
    if not get_corrections_table(gold).exists():
        return gold.read()
    corrections = get_corrections_table(gold).read()
    return exclude_known_keys(gold.read(), corrections, GOLD_KEY).unionByName(
        corrections
    )
