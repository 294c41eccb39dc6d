"""Streaming deduplication that keeps the first occurrence of each key.

`dropDuplicates` keeps an arbitrary row among duplicates in the same batch, and shuffles all of a key's
rows to one task. These jobs aggregate instead, so map-side partial aggregation absorbs retry storms.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.times import DAY, add_seconds
from ordertide.sources.tables import Table
from ordertide.streaming.runner import TRIGGER_DRAIN, append_stream

_CUMULATIVE_COUNT_COLUMN = "_copies_so_far"
_TIME_OFFSET_SECONDS = 2000 * 366 * DAY


def deduplicate(
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: str,
    trigger: str = TRIGGER_DRAIN,
    post_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    existing_keys_df: DataFrame | None = None,
) -> StreamingQuery:
    """Append the first row for each key to a table, after applying `post_transform`. State never expires.

    The earliest batch takes precedence, and within a batch the row with the lowest `order_by` is kept.
    `existing_keys_df` is a stream of keys that are already in the table.

    The state store holds only a cumulative count per key, which is unioned with the batch: a key is new
    if and only if all its occurrences so far are in this batch. Counting reads the keys a second time,
    which Spark's progress reports include in the number of input rows.
    """
    keys_df = (
        stream_df.select(*keys)
        if existing_keys_df is None
        else stream_df.select(*keys).unionByName(existing_keys_df)
    )
    # A key seen only once must be new, so counts are only emitted for duplicate keys.
    counts_df = (
        keys_df.groupBy(*keys)
        .agg(count("*").alias(_CUMULATIVE_COUNT_COLUMN))
        .filter(col(_CUMULATIVE_COUNT_COLUMN) > 1)
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return post_transform(
            _select_first_occurrences(
                batch_df,
                keys,
                col(order_by),
                coalesce(F.max(_CUMULATIVE_COUNT_COLUMN), lit(1)),
            )
        )

    with_counts_df = stream_df.unionByName(counts_df, allowMissingColumns=True)
    return append_stream(
        with_counts_df, table, trigger, deduplicate_batch, output_mode="update"
    )


def drop_retries(
    orders: DataFrame,
    table: Table,
    horizon: timedelta = timedelta(minutes=10),
    trigger: str = TRIGGER_DRAIN,
) -> StreamingQuery:
    """Deduplicate orders into a table using bounded state, assuming that retries are exact duplicates.

    An order is evicted from state once the stream's latest `timestamp` is more than `horizon` past its own.
    Rows that arrive after that are dropped as late data, since they can no longer be distinguished from retries.
    """
    # Spark evicts a key as soon as the watermark reaches it, hence the extra millisecond.
    watermark_delay = f"{horizon // timedelta(milliseconds=1) + 1} milliseconds"
    # Shift event time forward: Spark's initial watermark is the epoch, so orders from an unset clock would be late.
    shifted_df = orders.select(
        "order_id", add_seconds("timestamp", _TIME_OFFSET_SECONDS).alias("_clock")
    )
    counts_df = (
        shifted_df.withWatermark("_clock", watermark_delay)
        .groupBy("order_id", "_clock")
        .agg(count("*").alias(_CUMULATIVE_COUNT_COLUMN))
    )
    counts_df = counts_df.select(
        "order_id",
        add_seconds("_clock", -_TIME_OFFSET_SECONDS).alias("timestamp"),
        _CUMULATIVE_COUNT_COLUMN,
    )
    keys = ["order_id", "timestamp"]

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return _select_first_occurrences(
            batch_df, keys, lit(0), copies_so_far=F.max(_CUMULATIVE_COUNT_COLUMN)
        )

    with_counts_df = orders.unionByName(counts_df, allowMissingColumns=True)
    return append_stream(
        with_counts_df, table, trigger, deduplicate_batch, output_mode="update"
    )


def _select_first_occurrences(
    batch_df: DataFrame, keys: Sequence[str], order_by: Column, copies_so_far: Column
) -> DataFrame:
    """Given a batch of data rows and count rows, return the first row of each key that has only occurred in this batch."""
    columns = batch_df.drop(_CUMULATIVE_COUNT_COLUMN).columns
    is_data_row = col(_CUMULATIVE_COUNT_COLUMN).isNull()
    per_key_df = batch_df.groupBy(*keys).agg(
        min_by(
            struct(*(name for name in columns if name not in keys)),
            when(is_data_row, order_by),
        ).alias("_first"),
        (count_if(is_data_row) == copies_so_far).alias("_is_new"),
    )
    return per_key_df.filter("_is_new").select(*keys, "_first.*").select(*columns)
