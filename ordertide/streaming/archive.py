"""Schemaless archiving of the topic, alongside the medallion layers."""

import dataclasses
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ordertide.sources import files
from ordertide.sources.archive import INDEX_SCHEMA, Archive
from ordertide.sources.scratch import scratch_folder
from ordertide.sources.tables import Load
from ordertide.sources.topic import FolderTopic, KafkaTopic, Topic
from ordertide.streaming.runner import TRIGGER_DRAIN, StreamGroup, start_foreach_batch

FLUSH_SECONDS = 60
_POLL_INTERVAL = "1 second"


def archive_jsonl(
    messages_df: DataFrame, archive: Archive, trigger: str = TRIGGER_DRAIN
) -> StreamingQuery:
    """Write every message exactly once to the archive, and to its index if it has one."""
    files.make_folder(archive.spark, archive.folder)
    if archive.index:
        archive.index.create(INDEX_SCHEMA)
    return start_foreach_batch(
        messages_df, archive.append, archive.checkpoint_location, trigger
    )


@contextmanager
def archiving(
    topic: Topic, archive: Archive, flush_seconds: int = FLUSH_SECONDS
) -> Iterator[StreamingQuery]:
    """Archive a topic in the background, flushing at `archive.max_records` messages, after `flush_seconds`, and on exit."""
    if isinstance(topic, KafkaTopic):
        query = archive_jsonl(
            with_batch_thresholds(
                topic, archive.max_records, flush_seconds
            ).read_stream(),
            archive,
            _POLL_INTERVAL,
        )
    else:
        query = _flush_when_due(topic, archive, flush_seconds)
    try:
        yield query
    finally:
        failed = query.exception() is not None
        query.stop()
        if not failed:
            archive_jsonl(topic.read_stream(), archive).awaitTermination()


def with_batch_thresholds(
    topic: KafkaTopic, max_records: int, flush_seconds: int
) -> KafkaTopic:
    """Return a copy of the topic that triggers a batch only once `max_records` are pending or `flush_seconds` elapse."""
    trigger_options = {
        "minOffsetsPerTrigger": str(max_records),
        "maxTriggerDelay": f"{flush_seconds}s",
    }
    return dataclasses.replace(
        topic, extra_options={**trigger_options, **topic.extra_options}
    )


def _flush_when_due(
    topic: FolderTopic, archive: Archive, flush_seconds: int
) -> StreamingQuery:
    """Start a query that counts pending messages and archives them when a size or time threshold is reached.

    A separate query is needed because a file source cannot report how many messages are pending.
    """
    pending_count, last_flush_time = 0, time.monotonic()

    def count_and_flush(batch_df: DataFrame, _: Load) -> None:
        nonlocal pending_count, last_flush_time
        pending_count += batch_df.filter("is_message").count()
        if pending_count >= archive.max_records or (
            pending_count and time.monotonic() - last_flush_time >= flush_seconds
        ):
            StreamGroup(archive_jsonl(topic.read_stream(), archive)).wait()
            pending_count, last_flush_time = 0, time.monotonic()

    heartbeat_df = (
        topic.spark.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .select(lit(False))
    )
    events_df = (
        topic.read_stream().select(lit(True).alias("is_message")).union(heartbeat_df)
    )
    return start_foreach_batch(
        events_df,
        count_and_flush,
        scratch_folder(topic.spark, "arrivals"),
        _POLL_INTERVAL,
    )
