"""Streaming customer analytics: active customers, sessionization and order burst detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    row_number,
    session_window,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.numbers import order_count, total_items, total_sales
from ordertide.functions.sketches import distinct_estimate, distinct_sketch
from ordertide.functions.times import MINUTE, add_seconds
from ordertide.operators.bronze import arrival_bucket
from ordertide.operators.gold import WATERMARK_DELAY, aggregate_by_window
from ordertide.operators.joins import lookup
from ordertide.operators.ordered import running
from ordertide.operators.silver import filter_timestamped_orders
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Load, Table
from ordertide.streaming.runner import TRIGGER_DRAIN, append_stream, start_foreach_batch


def active_customers(
    silver: DataFrame, table: Table, trigger: str = TRIGGER_DRAIN
) -> StreamingQuery:
    """Append the order count and approximate distinct customer and province counts for each closed hourly window.

    The state for an open window is two bounded-size sketches, regardless of the number of customers.
    """
    orders_df = silver.select("timestamp", "customer_id", "city_province")
    sketches = [
        distinct_sketch("customer_id").alias("customers"),
        distinct_sketch("city_province").alias("provinces"),
    ]
    hourly_df = aggregate_by_window(
        orders_df, "1 hour", [], [order_count(), *sketches]
    ).select(
        "window_start",
        "order_count",
        distinct_estimate("customers").alias("approx_customers"),
        distinct_estimate("provinces").alias("approx_provinces"),
    )
    return append_stream(hourly_df, table, trigger)


def customer_sessions(
    silver: DataFrame,
    table: Table,
    trigger: str = TRIGGER_DRAIN,
    gap: str = "30 minutes",
) -> StreamingQuery:
    """Append each session once it closes. A session is a run of one customer's orders at most `gap` apart."""
    sessions_df = (
        filter_timestamped_orders(silver, "customer_id")
        .select("customer_id", "timestamp", "total_amount", "quantity")
        .withWatermark("timestamp", WATERMARK_DELAY)
        .groupBy("customer_id", session_window("timestamp", gap))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("last_order_at"),
            order_count(),
            total_sales(),
            total_items(),
        )
    )
    return append_stream(sessions_df.drop("session_window"), table, trigger)


def order_bursts(
    silver: DataFrame,
    table: Table,
    trigger: str = TRIGGER_DRAIN,
    min_orders: int = 5,
    span_seconds: int = MINUTE,
) -> StreamingQuery:
    """Append an alert for each order whose customer has at least `min_orders` orders in the trailing `span_seconds`.

    Orders are buffered in the state store in sliding windows two spans long. They are bucketed by arrival
    rather than by customer, which bounds bucket size and spreads a hot customer across all partitions.
    When a window closes, its orders are emitted and evicted from state. Those in its second half are
    evaluated for alerts, and those in its first half provide the lookback.
    """
    key_columns = ["ingest_seq", "customer_id", "timestamp"]
    orders_df = filter_timestamped_orders(silver, "customer_id").select(
        *key_columns, "quantity"
    )
    buckets_df = aggregate_by_window(
        orders_df.withColumn("block", arrival_bucket(orders_df)),
        f"{2 * span_seconds} seconds",
        ["block"],
        [
            col("window").alias("period"),
            collect_list(struct(*orders_df.columns)).alias("pack"),
        ],
        slide=f"{span_seconds} seconds",
    )
    is_in_second_half = col("timestamp") >= add_seconds("window_start", span_seconds)

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        candidates_df = _filter_alert_candidates(batch_df, min_orders).select(
            "window_start", *orders_df.columns
        )
        window_orders_df = materialize(
            candidates_df.withColumn("judged", is_in_second_half)
        )
        if window_orders_df.isEmpty():
            return
        bursts_df = materialize(
            _compute_rolling_totals(window_orders_df, span_seconds).filter(
                col("recent_orders") >= min_orders
            )
        )
        alerts_df = lookup(
            window_orders_df.filter("judged").select(*key_columns),
            bursts_df,
            ["customer_id", "timestamp"],
            "inner",
        )
        table.append(
            alerts_df.select(*key_columns, "recent_orders", "recent_items"), load
        )

    table.create(
        orders_df.select(*key_columns)
        .schema.add("recent_orders", "long")
        .add("recent_items", "long")
    )
    exploded_df = buckets_df.select("period", "block", inline("pack"))
    return start_foreach_batch(
        exploded_df, write_batch, table.checkpoint_location, trigger
    )


def _filter_alert_candidates(window_orders_df: DataFrame, min_orders: int) -> DataFrame:
    """Keep the orders of customers with at least `min_orders` in the window. No others can contribute to an alert.

    To avoid skew, only a customer's first `min_orders` orders per bucket are shuffled together for counting.
    Any further orders already exceed the threshold and stay partitioned by bucket, so a hot key spans many tasks.
    """
    # The state is already partitioned by period and block, so this window needs no shuffle.
    bucket_window = Window.partitionBy("customer_id", "period", "block").orderBy(
        "ingest_seq", "timestamp", "quantity"
    )
    ranked_df = window_orders_df.withColumns(
        {
            "window_start": col("period.start"),
            "is_surplus": row_number().over(bucket_window) > min_orders,
        }
    )
    customer_window = Window.partitionBy(
        "customer_id", "window_start", when(col("is_surplus"), col("block"))
    )
    meets_threshold = col("is_surplus") | (
        count("*").over(customer_window) >= min_orders
    )
    return ranked_df.withColumn("is_busy", meets_threshold).filter("is_busy")


def _compute_rolling_totals(
    window_orders_df: DataFrame, span_seconds: int
) -> DataFrame:
    """Compute `recent_orders` and `recent_items` for each customer and timestamp with an order to evaluate.

    Each order adds a positive delta at its timestamp and a negative one a span later, so one running sum yields
    all the totals. A sliding window frame would re-aggregate a hot customer's orders for every row. The sum is
    computed over evenly sized ranges, so even a single customer's window need not fit in one task.
    """

    def make_delta(event_time: Column, sign: int) -> Column:
        return struct(event_time.alias("moment"), lit(sign).alias("sign"))

    increment = make_delta(col("timestamp"), 1)
    decrement = make_delta(add_seconds("timestamp", span_seconds), -1)
    deltas_df = window_orders_df.select(
        "*",
        inline(
            when(col("judged"), array(increment)).otherwise(array(increment, decrement))
        ),
    )
    net_deltas_df = deltas_df.groupBy(
        "window_start", "customer_id", col("moment").alias("timestamp")
    ).agg(
        F.sum("sign").alias("orders"),
        F.sum(col("quantity").cast("long") * col("sign")).alias("items"),
        F.max("judged").alias("judged"),
    )
    sums = {"recent_orders": col("orders"), "recent_items": col("items")}
    totals_df = running(
        net_deltas_df, ["window_start", "customer_id"], ["timestamp"], sums=sums
    )
    return totals_df.filter("judged").select("customer_id", "timestamp", *sums)
