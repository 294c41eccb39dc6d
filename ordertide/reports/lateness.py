"""Late data and latency reports for streaming gold, simulated in batch from silver ingestion times.

Assumes one micro-batch per minute of `ingested_at`. Spark filters late rows using the previous batch's watermark,
so each row is compared with the maximum event time ingested two or more minutes earlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from ordertide.functions.times import HOUR, MINUTE, add_seconds, floor_time
from ordertide.operators.joins import lookup
from ordertide.operators.ordered import running
from ordertide.operators.silver import filter_timestamped_orders

DELAYS_MINUTES = (0, 1, 5, 15, 60, 1440)


def late_orders(silver: DataFrame, delay_minutes: int = 1) -> DataFrame:
    """Return the orders that arrived after their window closed, with the `watermark` in effect on arrival."""
    orders = _with_max_event_time(silver, "ingest_seq", "order_id", "total_amount")
    dropped = orders.filter(_is_dropped_as_late(delay_minutes)).withColumn(
        "watermark", _watermark(delay_minutes)
    )
    return dropped.select(
        "ingest_seq",
        "order_id",
        "batch_minute",
        "window_end",
        "watermark",
        "total_amount",
    )


def delay_tradeoff(
    silver: DataFrame, delays_minutes: Sequence[int] = DELAYS_MINUTES
) -> DataFrame:
    """Compute the order count and revenue that gold would drop for each watermark delay."""

    def aggregate_losses(delay: int) -> Column:
        is_dropped = _is_dropped_as_late(delay)
        return struct(
            lit(delay).alias("delay_minutes"),
            count_if(is_dropped).alias("lost_orders"),
            zeroifnull(F.sum(when(is_dropped, col("total_amount")))).alias(
                "lost_sales"
            ),
            try_divide(count_if(is_dropped), count("*")).alias("lost_share"),
        )

    losses = _with_max_event_time(silver, "total_amount").agg(
        array(*map(aggregate_losses, delays_minutes)).alias("losses")
    )
    return losses.select(inline("losses"))


def gold_freshness(silver: DataFrame, delay_minutes: int = 1) -> DataFrame:
    """Return hourly counts of non-empty and still-open minute windows, and the latency from window end to close.

    A window closes when the first order placed at least `delay_minutes` after its end reaches silver,
    so gold lags during low traffic regardless of stream throughput.
    """
    event_minute = unix_seconds(floor_time("timestamp", MINUTE)).alias("placed")
    arrivals = (
        filter_timestamped_orders(silver)
        .groupBy(event_minute)
        .agg(F.min(unix_micros("ingested_at")).alias("first_arrival"))
    )
    # Emit two rows per minute: its own window, and the latest of the earlier windows that its first arrival closes.
    last_closed = col("placed") - (delay_minutes + 1) * MINUTE
    is_event_minute = col("minute") == col("placed")
    timeline = (
        arrivals.withColumn("minute", explode(array("placed", last_closed)))
        .groupBy("minute")
        .agg(
            bool_or(is_event_minute).alias("has_orders"),
            F.min(when(~is_event_minute, col("first_arrival"))).alias("closer"),
        )
    )
    windows = running(
        timeline, [], [desc("minute")], minima={"closed_at": col("closer")}
    ).filter("has_orders")

    latency_secs = (col("closed_at") - (col("minute") + MINUTE) * 1_000_000) / 1e6
    return windows.groupBy(
        floor_time(timestamp_seconds("minute"), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("windows"),
        count_if(latency_secs.isNull()).alias("open_windows"),
        avg(latency_secs).alias("mean_wait_seconds"),
        F.max(latency_secs).alias("max_wait_seconds"),
    )


def _with_max_event_time(silver: DataFrame, *columns: str) -> DataFrame:
    """Return timestamped orders with `batch_minute`, `window_end` and `horizon` (max event time for the watermark)."""
    orders = filter_timestamped_orders(silver).withColumn(
        "batch_minute", floor_time("ingested_at", MINUTE)
    )
    batches = orders.groupBy("batch_minute").agg(F.max("timestamp").alias("newest"))
    # Each batch needs a lookup row at its own minute, but its max event time takes effect two minutes later.
    entries = array(
        struct("batch_minute", lit(None).cast("timestamp").alias("newest")),
        struct(add_seconds("batch_minute", 2 * MINUTE).alias("batch_minute"), "newest"),
    )
    timeline = (
        batches.select(inline(entries))
        .groupBy("batch_minute")
        .agg(F.max("newest").alias("newest"))
    )
    max_event_times = running(
        timeline, [], ["batch_minute"], maxima={"horizon": col("newest")}
    ).drop("newest")
    window_end = add_seconds(floor_time("timestamp", MINUTE), MINUTE).alias(
        "window_end"
    )
    return lookup(
        orders.select(*columns, "batch_minute", window_end),
        max_event_times,
        ["batch_minute"],
    )


def _watermark(delay_minutes: int) -> Column:
    return add_seconds("horizon", -delay_minutes * MINUTE)


def _is_dropped_as_late(delay_minutes: int) -> Column:
    return col("window_end") <= _watermark(delay_minutes)
