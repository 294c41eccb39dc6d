"""Start and supervise streaming queries, with exactly-once batch writes."""

import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertide.session import is_local_mode
from ordertide.sources import files
from ordertide.sources.scratch import short_lived_scratch
from ordertide.sources.tables import (
    Load,
    Table,
    pin_source_versions,
    require_unchanged_sources,
)

# A trigger is either TRIGGER_DRAIN (process all available data, then stop) or a processing-time interval.
TRIGGER_DRAIN = "drain"
TRIGGER_IMMEDIATE = "0 seconds"
TRIGGER_EVERY_MINUTE = "60 seconds"

_STATE_DEFAULTS = {
    # Keep state off-heap and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume customer's orders into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_LOCAL_MODE_DEFAULTS = {
    # Let short-lived queries share generated code instead of recompiling it on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}
_LOCAL_DISK_DEFAULTS = {
    # On local disk, Hadoop's FileContext API spawns a process for every rename, and both FileContext
    # and FileSystem already write checksums.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_SOURCE_CHECK_SECONDS = 30
_start_lock = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Load], object],
    checkpoint: str,
    trigger: str = TRIGGER_DRAIN,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, with scratch space scoped to the batch.

    A batch replayed after a failure gets the same `Load` as before, which allows idempotent
    writes. Each `Load` includes the checkpoint's query ID, so a new checkpoint never reuses one.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(stream.sparkSession):
            handler(batch_df, Load(query_id.result(), batch_id))

    query = _start_query(
        stream,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        trigger,
    )
    query_id.set_result(query.id)
    return query


def append_stream(
    stream: DataFrame,
    table: Table,
    trigger: str = TRIGGER_DRAIN,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append each batch to a table exactly once, after applying `finish`, a lazy transform unsupported on streams."""
    transform = finish or (lambda df: df)
    table.create(transform(stream).schema)
    if finish is None and output_mode == "append" and (sink := table.sink(stream)):
        return _start_query(stream, sink, table.checkpoint_location, trigger)
    return start_foreach_batch(
        stream,
        lambda df, load: table.append(transform(df), load),
        table.checkpoint_location,
        trigger,
        output_mode,
    )


class StreamGroup:
    """Dependent streaming queries, ordered upstream first, that share a lifecycle."""

    def __init__(self, *members: "StreamingQuery | StreamGroup") -> None:
        self.queries: list[StreamingQuery] = []
        for member in members:
            self.queries += (
                member.queries if isinstance(member, StreamGroup) else [member]
            )

    @classmethod
    def chain(cls, queries: Iterable[StreamingQuery], trigger: str) -> "StreamGroup":
        """Start the queries a generator yields, sequentially with `TRIGGER_DRAIN` and concurrently otherwise."""
        group = cls()
        try:
            for query in queries:
                group.add(query)
                if trigger == TRIGGER_DRAIN:
                    query.awaitTermination()
        except BaseException:
            group.stop()
            raise
        return group

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def add(self, query: StreamingQuery) -> None:
        """Add a query that is downstream of those already in the group."""
        self.queries.append(query)

    def catch_up(self) -> None:
        """Block until every query has processed all available input. The source must pause for this to return."""
        for query in self.queries:
            # The first call can return early if a trigger polled the source before the input arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def wait(self, poll_seconds: float = 0.05) -> None:
        """Block until any query terminates, then stop the rest. Raise if a query failed or a source was rewritten."""
        next_source_check = time.monotonic()
        try:
            while all(query.isActive for query in self.queries):
                if time.monotonic() >= next_source_check:
                    next_source_check += _SOURCE_CHECK_SECONDS
                    for query in self.queries:
                        require_unchanged_sources(
                            SparkSession.active(), checkpoint=query.name
                        )
                time.sleep(poll_seconds)
            failures = [
                query.exception() for query in self.queries if not query.isActive
            ]
        finally:
            self.stop()
        for failure in filter(None, failures):
            raise failure

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    pin_source_versions(stream, checkpoint)
    writer = (
        writer.trigger(availableNow=True)
        if trigger == TRIGGER_DRAIN
        else writer.trigger(processingTime=trigger)
    )
    with _start_lock, _apply_state_defaults(stream.sparkSession, checkpoint):
        return (
            writer.queryName(checkpoint)
            .option("checkpointLocation", checkpoint)
            .start()
        )


@contextmanager
def _apply_state_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a query copies them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        defaults |= _LOCAL_MODE_DEFAULTS
        # Each partition is a state store with its own files, and Spark never coalesces them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        if files.is_local(spark, checkpoint):
            defaults |= _LOCAL_DISK_DEFAULTS
    unset_configs = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in unset_configs.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)
