"""Apply amendments, cancellations and returns to gold, retracting the contributions of superseded order versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.numbers import order_count, total_items, total_sales
from ordertide.functions.text import matches_any_label
from ordertide.functions.times import MINUTE, floor_time
from ordertide.operators.gold import (
    WINDOW_DURATION,
    filter_orders_in_windows,
    aggregate_by_window,
)
from ordertide.operators.keyed import last_per_key
from ordertide.operators.silver import conform_to_silver, drop_incomplete_rows
from ordertide.schemas import ENGLISH_STATUSES, GOLD_KEY, PROVINCE_COLUMNS, StatusLabels
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Load, Table
from ordertide.streaming.runner import TRIGGER_DRAIN, start_foreach_batch

_TIME_AND_PROVINCE_COLUMNS = ["timestamp", *PROVINCE_COLUMNS]


def follow_corrections(
    bronze: DataFrame,
    silver: Table,
    gold: Table,
    trigger: str = TRIGGER_DRAIN,
    statuses: StatusLabels = ENGLISH_STATUSES,
) -> StreamingQuery:
    """Maintain gold aggregates over the latest version of each order, excluding failed orders.

    The state store holds each order's latest version and every gold key it has belonged to. Each batch appends the new
    version to `silver` once per key, so that a gold row can be recomputed from its own minute alone. This avoids
    subtracting old values, so even a NaN does not persist, and no batch scans unaffected dates. Gold rows with no
    remaining orders are deleted. Replaying a batch is idempotent.
    """
    orders_df = conform_to_silver(
        drop_incomplete_rows(bronze, ["order_id", *PROVINCE_COLUMNS, "delivery_status"])
    )
    group_key = struct(
        floor_time("timestamp", MINUTE).alias("timestamp"), *PROVINCE_COLUMNS
    )
    versions_df = (
        orders_df.groupBy("order_id")
        .agg(
            max_by(struct(*orders_df.columns), "ingest_seq").alias("version"),
            max_by(group_key, "ingest_seq").alias("own_place"),
            collect_set(group_key).alias("places"),
        )
        .withColumn("place", explode("places"))
        .withColumn("is_here", col("place") == col("own_place"))
        .select("order_id", "place.*", "version.ingest_seq", "is_here", "version")
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        appended_df = silver.append(batch_df, load)
        affected_df = materialize(
            aggregate_by_window(
                appended_df, WINDOW_DURATION, PROVINCE_COLUMNS, [order_count()]
            ).drop("order_count")
        )
        totals_df = affected_df.join(
            _aggregate_current_sales(
                filter_orders_in_windows(silver.read(), affected_df), statuses
            ),
            affected_df.columns,
            "left",
        )
        gold.upsert(
            materialize(totals_df.withColumn("is_empty", col("order_count").isNull())),
            GOLD_KEY,
            "is_empty",
        )

    silver.create(versions_df.schema)
    gold.create(_aggregate_current_sales(silver.read(), statuses).schema)
    return start_foreach_batch(
        versions_df, write_batch, silver.checkpoint_location, trigger, "update"
    )


def get_current_versions(silver: DataFrame) -> DataFrame:
    """Return the latest version of each order from the silver table that `follow_corrections` maintains."""
    return last_per_key(silver.filter("is_here"), ["order_id"], ["ingest_seq"]).select(
        "version.*"
    )


def _aggregate_current_sales(
    versions_df: DataFrame, statuses: StatusLabels
) -> DataFrame:
    required_columns = [
        "order_id",
        *_TIME_AND_PROVINCE_COLUMNS,
        "ingest_seq",
        "version.total_amount",
        "version.quantity",
    ]
    is_included = col("is_here") & ~matches_any_label(
        "version.delivery_status", statuses.failed
    )
    latest_df = last_per_key(
        versions_df.select(*required_columns, is_included.alias("counts")),
        ["order_id", *_TIME_AND_PROVINCE_COLUMNS],
        ["ingest_seq"],
    )
    return aggregate_by_window(
        latest_df.filter("counts"),
        WINDOW_DURATION,
        PROVINCE_COLUMNS,
        [total_sales(), total_items(), order_count()],
    )
