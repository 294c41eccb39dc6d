"""Delivery status transition, backlog and time-to-delivery reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    product,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from ordertide.functions.numbers import is_finite, sum_measures
from ordertide.functions.text import normalize_text, matches_any_label
from ordertide.functions.times import DAY, HOUR
from ordertide.operators.joins import lookup
from ordertide.operators.keyed import last_per_key
from ordertide.operators.silver import (
    all_not_null,
    apply_defaults,
    recompute_total,
    drop_incomplete_rows,
)
from ordertide.operators.status import status_log, filter_status_events
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import ENGLISH_STATUSES, PROVINCE_COLUMNS, StatusLabels
from ordertide.sources.scratch import materialize


def status_funnel(bronze: DataFrame) -> DataFrame:
    """Return counts and dwell times per status transition. `to_status` is null for orders still in `from_status`."""
    # Each change ends one status interval and starts the next, so explode it into a row for each.
    is_start = col("stay_no") == col("change_no")
    changed_at_micros = unix_micros("changed_at")
    status_intervals = (
        status_log(filter_status_events(bronze))
        .withColumn("stay_no", explode(array(col("change_no") - 1, "change_no")))
        .filter(col("stay_no") >= 0)
        .groupBy("order_id", "stay_no")
        .agg(
            F.max(when(is_start, col("to_status"))).alias("from_status"),
            F.max(when(is_start, changed_at_micros)).alias("entered"),
            F.max(when(~is_start, col("to_status"))).alias("to_status"),
            F.max(when(~is_start, changed_at_micros)).alias("left"),
        )
    )
    dwell_secs = (col("left") - col("entered")) / 1e6
    return status_intervals.groupBy("from_status", "to_status").agg(
        count("*").alias("stays"),
        avg(dwell_secs).alias("mean_seconds"),
        F.max(dwell_secs).alias("max_seconds"),
    )


def open_backlog(
    bronze: DataFrame, statuses: StatusLabels = ENGLISH_STATUSES
) -> DataFrame:
    """Return end-of-hour snapshots of open order count and value by region and status, for dates with events.

    Each order state's interval is split into dyadic blocks of 1, 2, 4... hours, and a snapshot sums the few blocks
    that contain it. This avoids exploding long-open orders into one row per hour, and needs no subtraction,
    which would accumulate floating-point errors.
    """
    events = recompute_total(
        apply_defaults(drop_incomplete_rows(bronze, ["order_id", "delivery_status"]))
    )
    days = materialize(
        events.select(floor(unix_seconds("ingested_at") / DAY).alias("day")).distinct()
    )
    first_day, last_day = days.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    first_hour = 24 * first_day
    n_hours = 24 * (last_day - first_day + 1)
    levels = explode(sequence(lit(0), lit(n_hours.bit_length())))
    group_keys = ["region", "delivery_status"]
    sum_exprs = sum_measures("open_orders", "open_sales")

    states = events.select(
        "order_id",
        "ingested_at",
        "ingest_seq",
        "region",
        normalize_text("delivery_status").alias("delivery_status"),
        (floor(unix_seconds("ingested_at") / HOUR) - first_hour).alias("hour"),
        when(is_finite("total_amount"), col("total_amount"))
        .otherwise(0.0)
        .alias("open_sales"),
    )
    intervals = (
        last_per_key(states, ["order_id", "hour"], ["ingested_at", "ingest_seq"])
        .withColumn(
            "until",
            lead("hour", 1, n_hours).over(
                Window.partitionBy("order_id").orderBy("hour")
            ),
        )
        .filter(matches_any_label("delivery_status", statuses.open))
        .groupBy(*group_keys, "hour", "until")
        .agg(count("*").alias("open_orders"), *sum_measures("open_sales"))
    )
    blocks = intervals.withColumn("level", levels).withColumn(
        "block", explode(_dyadic_intervals())
    )
    block_totals = blocks.groupBy(*group_keys, "level", "block").agg(*sum_exprs)
    hours = sequence(
        expr("shiftleft(block, level)"), expr("shiftleft(block + 1, level) - 1")
    )
    snapshots = (
        block_totals.withColumn("hour", explode(hours))
        .groupBy("hour", *group_keys)
        .agg(*sum_exprs)
    )
    filtered = lookup(
        snapshots.withColumn("day", expr("hour div 24") + first_day),
        days,
        ["day"],
        "left_semi",
    )
    snapshot_at = timestamp_seconds((col("hour") + first_hour + 1) * HOUR).alias(
        "snapshot_at"
    )
    return filtered.select(snapshot_at, *group_keys, "open_orders", "open_sales")


def delivery_curve(
    bronze: DataFrame, statuses: StatusLabels = ENGLISH_STATUSES
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of orders delivered by each elapsed hour, per province.

    Only orders whose first event is pending are included, timed from that event. Failed and in-progress orders are
    right-censored at their observed duration, whereas a plain average would exclude the slowest deliveries.
    """
    events = drop_incomplete_rows(bronze, ["order_id", "delivery_status"])
    status = col("delivery_status")

    def build_event_struct(labels: Sequence[str], *extra_columns: str) -> Column:
        return struct(
            "ingested_at",
            "ingest_seq",
            matches_any_label(status, labels).alias("matches"),
            *extra_columns,
        )

    orders = events.groupBy("order_id").agg(
        F.min(build_event_struct(statuses.pending, *PROVINCE_COLUMNS)).alias("start"),
        F.min(
            when(
                matches_any_label(status, statuses.settled),
                build_event_struct(statuses.delivered),
            )
        ).alias("end"),
    )
    ended_at = coalesce(
        "end.ingested_at", global_aggregate(events, F.max("ingested_at"))
    )
    wait_hours = floor(
        (unix_micros(ended_at) - unix_micros("ingested_at")) / (HOUR * 1_000_000)
    )
    wait_counts = (
        orders.select("start.*", "end")
        .filter(col("matches") & all_not_null())
        .withColumn("wait_hours", wait_hours)
        .groupBy(*PROVINCE_COLUMNS, "wait_hours")
        .agg(count("*").alias("orders"), count_if("end.matches").alias("deliveries"))
    )
    province_window = Window.partitionBy(*PROVINCE_COLUMNS)
    at_risk = wait_counts.withColumn(
        "at_risk", F.sum("orders").over(province_window.orderBy(desc("wait_hours")))
    )
    survival_prob = product(1 - col("deliveries") / col("at_risk")).over(
        province_window.orderBy("wait_hours")
    )
    return at_risk.filter(col("deliveries") > 0).select(
        *PROVINCE_COLUMNS,
        "wait_hours",
        "at_risk",
        "deliveries",
        (1 - survival_prob).alias("delivered_share"),
    )


def _dyadic_intervals() -> Column:
    """Return the indices of the 2^`level`-hour blocks that fit in [`hour`, `until`) but whose parent blocks do not."""
    first = expr("shiftright(hour - 1, level) + 1")
    end = expr("shiftright(until, level)")
    boundary_blocks = array(when(first % 2 == 1, first), when(end % 2 == 1, end - 1))
    return when(first < end, array_compact(boundary_blocks))
