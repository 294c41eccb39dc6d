"""Streaming medallion layers: topic to bronze, bronze to silver, silver to gold."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.bronze import parse_orders, to_raw_bronze
from ordertide.operators.gold import (
    WATERMARK_DELAY,
    GOLD_INPUT_COLUMNS,
    WINDOW_DURATION,
    windowed_sales,
)
from ordertide.operators.silver import to_silver, is_future_dated, with_order_date
from ordertide.sources.lake import Lake
from ordertide.sources.tables import Table
from ordertide.streaming.dedup import deduplicate
from ordertide.streaming.handover import get_cutover, read_handover_ids
from ordertide.streaming.progress import HELD_ORDERS
from ordertide.streaming.runner import (
    TRIGGER_DRAIN,
    TRIGGER_EVERY_MINUTE,
    StreamGroup,
    append_stream,
)


@dataclass(frozen=True)
class Windowing:
    """Window settings for the gold layer: the window `size` and the watermark `delay` for late orders.

    A single future-dated order advances the watermark and closes all earlier windows. If `max_lead` is
    set, orders dated more than that after ingestion are held back: each batch reports their count, the
    pipeline writes them to `held_orders`, and `reconcile_gold` adds them once their window has closed.
    """

    size: str = WINDOW_DURATION
    delay: str = WATERMARK_DELAY
    max_lead: timedelta | None = None


DEFAULT_WINDOWING = Windowing()


def ingest_bronze(
    messages: DataFrame, table: Table, trigger: str = TRIGGER_DRAIN
) -> StreamingQuery:
    """Parse each message with the order schema and append it to bronze, without a shuffle."""
    return append_stream(parse_orders(messages), table, trigger)


def ingest_raw_bronze(
    messages: DataFrame, table: Table, trigger: str = TRIGGER_DRAIN
) -> StreamingQuery:
    """Append each message to raw bronze as unparsed text with its broker metadata."""
    return append_stream(to_raw_bronze(messages), table, trigger)


def refine_silver(
    bronze: DataFrame, table: Table, trigger: str = TRIGGER_DRAIN
) -> StreamingQuery:
    """Append the rows `clean_orders` would keep to silver, deduplicating with no time limit."""
    _require_checkpoint(table)
    has_order_date = table.exists() and "order_date" in table.schema().names

    def transform_batch(deduped_df: DataFrame) -> DataFrame:
        return (
            with_order_date(to_silver(deduped_df))
            if has_order_date
            else to_silver(deduped_df)
        )

    return deduplicate(
        bronze,
        table,
        ["order_id"],
        "ingest_seq",
        trigger,
        transform_batch,
        read_handover_ids(table),
    )


def aggregate_gold(
    silver: DataFrame,
    table: Table,
    trigger: str = TRIGGER_DRAIN,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Aggregate sales by window and append each window to gold once, when it closes."""
    _require_checkpoint(table)
    if cutover := get_cutover(table):
        silver = silver.filter(cutover.is_open())
    if windowing.max_lead is not None:
        is_held = is_future_dated(windowing.max_lead)
        silver = (
            silver.select("ingested_at", *GOLD_INPUT_COLUMNS)
            .observe(HELD_ORDERS, count_if(is_held))
            .filter(~is_held)
        )
    return append_stream(
        windowed_sales(silver, windowing.size, delay=windowing.delay), table, trigger
    )


def drain_layers(
    messages: DataFrame, lake: Lake, windowing: Windowing = DEFAULT_WINDOWING
) -> None:
    """Process all available messages through each layer in sequence. A failure in any layer aborts the run."""
    StreamGroup.chain(
        _start_layer_streams(messages, lake, TRIGGER_DRAIN, windowing), TRIGGER_DRAIN
    )


def start_layers(
    messages: DataFrame,
    lake: Lake,
    interval: str = TRIGGER_EVERY_MINUTE,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamGroup:
    """Start all three layers concurrently. They run until the returned group is stopped."""
    if interval == TRIGGER_DRAIN:
        raise ValueError("layers that drain must wait for each other: use drain_layers")
    return StreamGroup.chain(
        _start_layer_streams(messages, lake, interval, windowing), interval
    )


def start_from_bronze(
    bronze: DataFrame,
    lake: Lake,
    trigger: str = TRIGGER_DRAIN,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> Iterator[StreamingQuery]:
    """Start and yield queries for `StreamGroup.chain`: silver, gold and, if `max_lead` is set, `held_orders`."""
    yield refine_silver(bronze, lake.silver, trigger)
    yield aggregate_gold(lake.silver.read_stream(), lake.gold, trigger, windowing)
    if windowing.max_lead is not None:
        held_orders = lake.silver.read_stream().filter(
            is_future_dated(windowing.max_lead)
        )
        yield append_stream(held_orders, lake.table(HELD_ORDERS), trigger)


def _start_layer_streams(
    messages: DataFrame, lake: Lake, trigger: str, windowing: Windowing
) -> Iterator[StreamingQuery]:
    yield ingest_bronze(messages, lake.bronze, trigger)
    yield from start_from_bronze(lake.bronze.read_stream(), lake, trigger, windowing)


def _require_checkpoint(table: Table) -> None:
    """Raise if the table has rows but no checkpoint, since reprocessing would duplicate every existing order."""
    if table.exists() and not table.is_fed_by_stream() and not table.read().isEmpty():
        raise ValueError(
            f"{table.path} has rows but no progress in {table.checkpoint_location}: hand it over first"
        )
