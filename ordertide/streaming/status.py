"""Streaming delivery tracking: status changes and stalled-order alerts."""

import dataclasses
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    session_window,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.text import matches_any_label
from ordertide.operators.gold import WATERMARK_DELAY
from ordertide.operators.joins import lookup
from ordertide.operators.silver import drop_incomplete_rows
from ordertide.operators.status import status_log, filter_status_events
from ordertide.schemas import ENGLISH_STATUSES, StatusLabels
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Load, Table
from ordertide.streaming.runner import (
    TRIGGER_DRAIN,
    StreamGroup,
    append_stream,
    start_foreach_batch,
)

_SUMMARY_COLUMNS = ["batch_no", "to_status", "last_status", "change_no"]


def log_statuses(
    bronze: DataFrame, log: Table, trigger: str = TRIGGER_DRAIN
) -> StreamGroup:
    """Append each order's first status and every later change to a log; see `filter_status_changes`.

    The first query reduces each batch to its status changes, in parallel even for an order stuck in a retry loop, and
    adds one summary row per order. The second keeps only those summaries in the state store and uses them to number
    changes across batches. State never expires: it holds two statuses and a count for each batch an order appeared in.
    No batch reads rows from earlier batches, or state for orders it does not contain.
    """
    status_events = filter_status_events(bronze)
    empty_log = status_log(log.spark.createDataFrame([], status_events.schema).limit(0))
    staging = dataclasses.replace(
        log,
        path=f"{log.path}_batches",
        checkpoint=f"{log.checkpoint_location}_of_batches",
    )

    def stage_changes(batch_df: DataFrame, load: Load) -> None:
        staging.append(
            _with_summaries(materialize(status_log(batch_df)), load.number), load
        )

    def append_numbered_changes(batch_df: DataFrame, load: Load) -> None:
        log.append(
            _continue_change_numbering(materialize(batch_df)).select(empty_log.columns),
            load,
        )

    def start_queries() -> Iterator[StreamingQuery]:
        yield start_foreach_batch(
            status_events, stage_changes, staging.checkpoint_location, trigger
        )
        staged = staging.read_stream()
        is_summary = col("last_status").isNotNull()
        combined = staged.filter(~is_summary).unionByName(
            _collect_histories(staged.filter(is_summary)), allowMissingColumns=True
        )
        yield start_foreach_batch(
            combined,
            append_numbered_changes,
            log.checkpoint_location,
            trigger,
            output_mode="update",
        )

    log.create(empty_log.schema)
    staging.create(_with_summaries(empty_log, 0).schema)
    return StreamGroup.chain(start_queries(), trigger)


def stalled_orders(
    bronze: DataFrame,
    table: Table,
    trigger: str = TRIGGER_DRAIN,
    patience: str = "2 hours",
    statuses: StatusLabels = ENGLISH_STATUSES,
) -> StreamingQuery:
    """Append an alert whenever an unsettled order receives no message within the `patience` timeout.

    Any message resets the timeout, and the latest non-null status is the order's status. Inactivity is
    measured by the watermark, so a full feed outage raises no alerts until messages resume. State is
    kept only for orders seen within `patience`, so an order that has been reported or has settled is
    re-evaluated only after its next message with a status.
    """
    status_seq = when(col("delivery_status").isNotNull(), col("ingest_seq"))
    inactive_orders = (
        drop_incomplete_rows(bronze, ["order_id"])
        .select("ingest_seq", "ingested_at", "order_id", "delivery_status")
        .withWatermark("ingested_at", WATERMARK_DELAY)
        .groupBy("order_id", session_window("ingested_at", patience))
        .agg(
            max_by("delivery_status", status_seq).alias("delivery_status"),
            F.max("ingested_at").alias("last_heard_at"),
            count("*").alias("message_count"),
        )
    )
    unsettled = inactive_orders.filter(
        ~matches_any_label("delivery_status", statuses.settled)
    )
    return append_stream(unsettled.drop("session_window"), table, trigger)


def _with_summaries(entries: DataFrame, batch_no: int) -> DataFrame:
    """Add a summary row per order to a batch's log, with its first status, `last_status` and change count."""
    summaries = entries.groupBy("order_id").agg(
        min_by("to_status", "change_no").alias("to_status"),
        max_by("to_status", "change_no").alias("last_status"),
        F.max("change_no").alias("change_no"),
    )
    return entries.unionByName(summaries, allowMissingColumns=True).withColumn(
        "batch_no", lit(batch_no).cast("long")
    )


def _collect_histories(summaries: DataFrame) -> DataFrame:
    """Collect the summaries so far into a `history` array for each order seen in more than one batch."""
    # Use a built-in aggregate, because a Python state function costs a call and a DataFrame per order.
    histories = summaries.groupBy("order_id").agg(
        collect_list(struct(*_SUMMARY_COLUMNS)).alias("history")
    )
    return histories.filter(size("history") > 1)


def _compute_prior_state(histories: DataFrame) -> DataFrame:
    """Return the prior status and starting change number for each of an order's batches after its first."""
    window = Window.partitionBy("order_id").orderBy("batch_no")
    lag_cols = {
        "earlier_status": lag("last_status").over(window),
        "earlier_changes": lag("change_no").over(window),
    }
    with_prior = (
        histories.select("order_id", inline("history"))
        .withColumns(lag_cols)
        .dropna(subset="earlier_status")
    )
    change_count = col("earlier_changes") + (
        col("to_status") != col("earlier_status")
    ).cast("long")
    return with_prior.select(
        "order_id",
        "batch_no",
        "earlier_status",
        F.sum(change_count).over(window).alias("first_change_no"),
    )


def _continue_change_numbering(batch_df: DataFrame) -> DataFrame:
    is_history = col("history").isNotNull()
    prior_state = _compute_prior_state(batch_df.filter(is_history))
    entries = lookup(
        batch_df.filter(~is_history).drop("history"),
        prior_state,
        ["order_id", "batch_no"],
    )
    updated_cols = {
        "change_no": col("change_no") + zeroifnull("first_change_no"),
        "from_status": coalesce("from_status", "earlier_status"),
    }
    return entries.withColumns(updated_cols).filter(
        ~col("from_status").eqNullSafe(col("to_status"))
    )
