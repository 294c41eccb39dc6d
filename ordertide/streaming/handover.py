"""Hand populated tables over to the streaming jobs after a backfill or checkpoint loss.

Each stream's initial state is derived from the tables and stored in its new checkpoint: the existing order IDs for
silver, and the start of the first open window for gold. The layers then start as usual and load it from there.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.types import StringType

from ordertide.operators.gold import WATERMARK_DELAY, WINDOW_DURATION, windowed_sales
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import make_schema
from ordertide.sources import files
from ordertide.sources.tables import ParquetFiles, Table

_KNOWN_IDS, _CUTOVER = "known_ids", "cutover.json"


class Cutover(NamedTuple):
    """The start of gold's first open window, in epoch microseconds, and silver's count of earlier orders at handover."""

    open_from: int
    closed_orders: int

    def is_open(self) -> Column:
        """Return a predicate matching orders whose window was still open at the cutover."""
        return col("timestamp") >= timestamp_micros(lit(self.open_from))


def hand_over_to_streaming(
    silver: Table,
    gold: Table,
    window_duration: str = WINDOW_DURATION,
    watermark_delay: str = WATERMARK_DELAY,
) -> None:
    """Bootstrap a checkpoint for each of the two tables that lacks one. This is idempotent.

    Windows that end at least `watermark_delay` before silver's latest order are treated as closed, and those after
    gold's latest window are appended now. The stream aggregates the open windows, including their existing orders.
    """
    orders_df = silver.read()
    if not gold.is_fed_by_stream():
        _hand_over_gold(orders_df, gold, window_duration, watermark_delay)
    if not silver.is_fed_by_stream():
        with files.staging(
            silver.spark, f"{silver.checkpoint_location}_new"
        ) as staging_dir:
            orders_df.select("order_id").write.parquet(f"{staging_dir}/{_KNOWN_IDS}")
            files.publish(silver.spark, staging_dir, silver.checkpoint_location)


def read_handover_ids(silver: Table) -> DataFrame | None:
    """Return a stream of the order IDs that silver contained at handover, or None if there was no handover."""
    ids_dir = f"{silver.checkpoint_location}/{_KNOWN_IDS}"
    if not files.exists(silver.spark, ids_dir):
        return None
    return ParquetFiles(
        silver.spark, ids_dir, make_schema(order_id=StringType())
    ).read_stream()


def get_cutover(gold: Table) -> Cutover | None:
    """Return the cutover of a gold table that was handed over with closed windows, or None if there is none."""
    cutover_path = f"{gold.checkpoint_location}/{_CUTOVER}"
    return (
        Cutover(**json.loads(files.read_text(gold.spark, cutover_path)))
        if files.exists(gold.spark, cutover_path)
        else None
    )


def count_late_orders_since_cutover(silver: Table, gold: Table) -> int:
    """Count the late orders added to silver in windows that were closed at the cutover. `reconcile_gold` adds them to gold."""
    cutover = get_cutover(gold)
    return (
        silver.read().filter(~cutover.is_open()).count() - cutover.closed_orders
        if cutover
        else 0
    )


def _hand_over_gold(
    orders_df: DataFrame, gold: Table, window_duration: str, watermark_delay: str
) -> None:
    watermark_df = orders_df.agg(
        (F.max("timestamp") - expr(f"INTERVAL '{watermark_delay}'")).alias("watermark")
    )
    first_open_window = watermark_df.select(
        unix_micros(window("watermark", window_duration)["start"])
    ).first()
    if first_open_window is None:
        return
    closed_orders_df = orders_df.filter(~Cutover(first_open_window[0], 0).is_open())
    gold.create(windowed_sales(closed_orders_df, window_duration).schema)
    is_missing_from_gold = coalesce(
        col("timestamp") >= global_aggregate(gold.read(), F.max("window_end")),
        lit(True),
    )
    gold.append(
        windowed_sales(closed_orders_df.filter(is_missing_from_gold), window_duration)
    )
    cutover_json = json.dumps(
        Cutover(first_open_window[0], closed_orders_df.count())._asdict()
    )
    with files.staging(gold.spark, f"{gold.checkpoint_location}_new") as staging_dir:
        files.write_text(gold.spark, f"{staging_dir}/{_CUTOVER}", cutover_json)
        files.publish(gold.spark, staging_dir, gold.checkpoint_location)
