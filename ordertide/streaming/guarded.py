"""Run the silver and gold streams over weekly deliveries, quarantining future-dated orders."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, LongType, TimestampType

from ordertide.functions.times import MINUTE, add_seconds, floor_time, utc_midnight
from ordertide.operators.silver import is_future_dated
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import make_schema
from ordertide.sources.lake import Lake
from ordertide.sources.tables import Load
from ordertide.streaming.layers import Windowing, start_from_bronze
from ordertide.streaming.runner import TRIGGER_IMMEDIATE, StreamGroup

DELIVERY_LOG_SCHEMA = make_schema(
    week_start=DateType(),
    new_orders=LongType(),
    held_orders=LongType(),
    late_orders=LongType(),
    watermark=TimestampType(),
    unguarded_watermark=TimestampType(),
    gold_rows=LongType(),
    gold_items=LongType(),
)


def run_with_future_quarantine(
    bronze_df: DataFrame,
    week_starts: Iterable[date],
    lake: Lake,
    max_lead: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Stream each weekly delivery into silver, gold and `held_orders`, and return the full `deliveries` log.

    `week_starts` yields each Monday once that week's data is available in `bronze_df`. The log records the counts of new,
    quarantined and late orders, and what the watermark would be without the quarantine. Each week is logged only once.
    """
    log_table = lake.table("deliveries")
    log_table.create(DELIVERY_LOG_SCHEMA)
    layers = start_from_bronze(
        bronze_df, lake, TRIGGER_IMMEDIATE, Windowing(max_lead=max_lead)
    )
    with StreamGroup.chain(layers, TRIGGER_IMMEDIATE) as streams:
        for week_start in week_starts:
            streams.catch_up()
            log_table.append(
                _summarize_delivery(week_start, lake, log_table.read(), max_lead),
                Load("week", week_start.toordinal()),
            )
    return log_table.read()


def _summarize_delivery(
    week_start: date, lake: Lake, log_df: DataFrame, max_lead: timedelta
) -> DataFrame:
    start, end = (
        utc_midnight(lit(week_start + timedelta(weeks=week_offset)))
        for week_offset in (0, 1)
    )
    orders_df = lake.silver.read().filter(
        (col("ingested_at") >= start) & (col("ingested_at") < end)
    )
    gold_df = lake.gold.read()
    is_quarantined = is_future_dated(max_lead)
    is_window_closed = add_seconds(
        floor_time("timestamp", MINUTE), MINUTE
    ) <= global_aggregate(log_df, F.max("watermark"))
    totals_df = orders_df.withColumn("is_late", ~is_quarantined & is_window_closed).agg(
        count("*").alias("new_orders"),
        count_if(is_quarantined).alias("held_orders"),
        count_if("is_late").alias("late_orders"),
        F.max(when(~is_quarantined, col("timestamp"))).alias("watermark"),
        F.max("timestamp").alias("unguarded_watermark"),
    )

    def advance_watermark(column_name: str) -> Column:
        return greatest(
            add_seconds(timestamp_millis(unix_millis(column_name)), -MINUTE),
            global_aggregate(log_df, F.max(column_name)),
        )

    return totals_df.withColumns(
        {
            "week_start": lit(week_start),
            "watermark": advance_watermark("watermark"),
            "unguarded_watermark": advance_watermark("unguarded_watermark"),
            "gold_rows": global_aggregate(gold_df, count("*")),
            "gold_items": global_aggregate(gold_df, zeroifnull(F.sum("total_items"))),
        }
    )
