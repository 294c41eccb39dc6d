"""Replay recorded traffic in chunks (deliveries) to test restarts and late data ahead of production."""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    greatest,
    lit,
    lpad,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from ordertide.functions.times import DAY, HOUR, week_start, utc_date
from ordertide.operators.totals import global_aggregate
from ordertide.sources import files
from ordertide.sources.lake import Lake
from ordertide.sources.scratch import scratch_folder
from ordertide.sources.tables import ParquetFiles, Table
from ordertide.streaming.layers import aggregate_gold, drain_layers
from ordertide.streaming.progress import dropped_late_data
from ordertide.streaming.runner import TRIGGER_IMMEDIATE, StreamGroup

log = logging.getLogger(__name__)


class Deliveries:
    """A streaming source that replays recorded rows unchanged, one delivery at a time.

    Rows are partitioned by `delivery` in a single pass. Iterating publishes each partition in full, in
    label order, and yields its label; `stream` reads only the partitions published so far.
    """

    def __init__(self, df: DataFrame, delivery: Column):
        self._spark = df.sparkSession
        self._folder = scratch_folder(self._spark, "deliveries")
        df.withColumn("delivery", delivery).write.parquet(
            f"{self._folder}/waiting", partitionBy="delivery"
        )
        self.stream = ParquetFiles(
            self._spark, f"{self._folder}/arrived/*", df.schema
        ).read_stream()

    @classmethod
    def weekly(cls, df: DataFrame) -> "Deliveries":
        """Create one delivery per UTC week of `ingested_at`, labelled with the date of its Monday."""
        return cls(df, week_start(utc_date("ingested_at")))

    @classmethod
    def halves(cls, df: DataFrame, timestamp_col: str = "ingested_at") -> "Deliveries":
        """Split the rows into delivery 1, up to the midpoint of their time range, and delivery 2, after it."""
        arrival = unix_micros(timestamp_col)
        return cls(
            df,
            when(
                arrival * 2 <= global_aggregate(df, F.min(arrival) + F.max(arrival)), 1
            ).otherwise(2),
        )

    @classmethod
    def last_day(cls, df: DataFrame, step_seconds: int = 8 * HOUR) -> "Deliveries":
        """Split the last 24 hours of `ingested_at` into steps, preceded by one backlog delivery of older rows."""
        arrival = unix_seconds("ingested_at")
        step = greatest(
            ceil((arrival - global_aggregate(df, F.max(arrival) - DAY)) / step_seconds),
            lit(0),
        )
        return cls(df, lpad(step.cast("string"), len(str(DAY)), "0"))

    def __iter__(self) -> Iterator[str]:
        for partition_dir in files.list_children(
            self._spark, f"{self._folder}/waiting", "delivery="
        ):
            label = partition_dir.removeprefix("delivery=")
            self.deliver(label)
            yield label

    def deliver(self, label: str) -> None:
        """Publish one delivery to the stream, if it has any rows."""
        staging_path = f"{self._folder}/waiting/delivery={label}"
        if files.exists(self._spark, staging_path):
            files.publish(self._spark, staging_path, f"{self._folder}/arrived/{label}")


def simulate_restart(messages: DataFrame, lake: Lake) -> DataFrame:
    """Restart every layer midway through a replay and return each table's row and item counts after each run.

    Run 1 receives the messages up to the midpoint of their time range, run 2 the rest and run 3 none.
    """
    deliveries = Deliveries.halves(messages, "broker_time")
    quantity_col_by_layer = {
        "bronze": "quantity",
        "silver": "quantity",
        "gold": "total_items",
    }
    all_counts = None
    for run_no in (1, 2, 3):
        deliveries.deliver(str(run_no))
        drain_layers(deliveries.stream, lake)
        for layer, quantity_col in quantity_col_by_layer.items():
            layer_counts = (
                lake.table(layer)
                .read()
                .agg(
                    lit(run_no).alias("run_no"),
                    lit(layer).alias("layer"),
                    count("*").alias("row_count"),
                    zeroifnull(F.sum(quantity_col)).alias("total_items"),
                )
            )
            all_counts = (
                layer_counts
                if all_counts is None
                else all_counts.unionByName(layer_counts)
            )
    return all_counts


def replay_gold(deliveries: Deliveries, gold: Table) -> dict[str, bool]:
    """Aggregate silver deliveries into gold one at a time and return whether each had late orders dropped."""
    query = aggregate_gold(deliveries.stream, gold, TRIGGER_IMMEDIATE)
    dropped_by_delivery, last_batch_id = {}, -1
    try:
        for label in deliveries:
            StreamGroup(query).catch_up()
            batches = [
                batch
                for batch in query.recentProgress
                if batch.numInputRows and batch.batchId > last_batch_id
            ]
            last_batch_id = max(
                (batch.batchId for batch in batches), default=last_batch_id
            )
            dropped = any(map(dropped_late_data, batches))
            dropped_by_delivery[label] = dropped
            log.info(
                "delivery %s: %s",
                label,
                "late orders were dropped" if dropped else "nothing was late",
            )
    finally:
        query.stop()
    return dropped_by_delivery
