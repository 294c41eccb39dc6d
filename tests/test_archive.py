"""Tests for the JSON Lines archive writer and the jobs that read it. Corrupted payloads are synthetic."""

import json
import re
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ordertide.jobs.archive import (
    backfill_bronze,
    compact_archive,
    read_compacted,
    replay_archive,
)
from ordertide.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, TEXT_LINE_SCHEMA
from ordertide.sources.archive import Archive, parse_file_timestamp
from ordertide.sources.lake import Lake
from ordertide.sources.topic import FolderTopic, KafkaTopic
from ordertide.streaming.archive import archive_jsonl, archiving, with_batch_thresholds
from ordertide.streaming.layers import drain_layers
from tests.builders import (
    FailAfterWriteTable,
    FileStreamInput,
    at,
    make_bronze_row,
    make_df,
    make_message,
    make_order,
    values,
)


def test_files_have_at_most_100_lines_and_utc_timestamped_names(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA)
    archive = Archive(spark, str(tmp_path / "archive"))
    archive_jsonl(
        source.add(*(make_message(offset, offset) for offset in range(250))), archive
    ).awaitTermination()
    paths = sorted(Path(archive.folder).glob("batch=*/valid=true/orders_*"))
    assert [len(path.read_text().splitlines()) for path in paths] == [100, 100, 50]
    assert all(
        re.fullmatch(r"orders_\d{8}_\d{6}_[0-9a-f]{8}\.jsonl", path.name)
        for path in paths
    )
    timestamps = values(
        archive.lines()
        .select(parse_file_timestamp(col("file_name")).alias("stamp"))
        .distinct()
    )
    assert [
        abs(timestamp - datetime.now(UTC)) < timedelta(minutes=10)
        for timestamp in timestamps
    ] == [True]


def test_stop_flushes_and_restart_writes_no_duplicates(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA)
    archive = Archive(spark, str(tmp_path / "archive"))
    archive_jsonl(
        source.add(make_message(0, b'{\r\n "a": "x\\ny"\n}')), archive
    ).awaitTermination()
    with archiving(FolderTopic(spark, str(source.folder)), archive, flush_seconds=3600):
        source.add(make_message(1, b"\xff\n"), make_message(2, [1]))
    archive_jsonl(source.add(), archive).awaitTermination()

    records = [(valid, json.loads(line)) for valid, line in values(archive.read())]
    assert records == [
        (False, {"msg_partition": 0, "msg_offset": 1, "hex": "FF0A"}),
        (True, [1]),
        (True, {"a": "x\ny"}),
    ]
    assert len(list(Path(archive.folder).glob("batch=*"))) == 2


def test_archive_with_only_invalid_payloads_has_no_lines_to_replay(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA)
    archive = Archive(spark, str(tmp_path / "archive"))
    archive_jsonl(source.add(make_message(0, None)), archive).awaitTermination()
    assert (values(archive.read(), "valid"), values(archive.lines())) == ([False], [])


def test_batch_thresholds_set_kafka_trigger_options(spark):
    topic = with_batch_thresholds(
        KafkaTopic(spark, "broker:9093", "orders"), max_records=100, flush_seconds=60
    )
    assert (
        topic.read_options().items()
        >= {"minOffsetsPerTrigger": "100", "maxTriggerDelay": "60s"}.items()
    )


@pytest.mark.parametrize(("flush_seconds", "more"), [(3600, 2), (5, 0)])
def test_folder_topic_flushes_at_record_or_time_limit(
    spark, tmp_path, flush_seconds, more
):
    source = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA)
    archive = Archive(spark, str(tmp_path / "archive"), max_records=3)

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    source.add(make_message(0, 0))
    with archiving(
        FolderTopic(spark, str(source.folder)), archive, flush_seconds
    ) as query:
        if more:
            wait_for(lambda: len(query.recentProgress) > 1)
            assert not Path(archive.folder).exists()
            source.add(make_message(1, 1), make_message(2, 2))
        wait_for(lambda: list(Path(archive.folder).glob("batch=*")))
        assert archive.read().count() == 1 + more


def test_index_matches_files_after_failure_between_writes(spark, lake, tmp_path):
    source = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA)
    index = lake.table("index")
    archive, failing_archive = (
        Archive(spark, lake.folder("archive"), max_records=2, index=table)
        for table in (index, FailAfterWriteTable(spark, index.path))
    )
    payloads = [
        make_order("a"),
        b"junk",
        make_order("b"),
        [1],
        make_order(7),
        make_order("a", price=2),
        make_order("a", price=3),
    ]
    messages = [make_message(*entry) for entry in enumerate(payloads)]
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        archive_jsonl(source.add(*messages[5::-1]), failing_archive).awaitTermination()
    archive_jsonl(source.add(messages[6]), archive).awaitTermination()

    paths = {
        path.name: path for path in Path(archive.folder).glob("batch=*/valid=true/*")
    }
    index_rows = values(index.read(), "msg_offset", "order_id", "file_name", "line_no")
    assert [row[:2] for row in index_rows] == [
        (0, "a"),
        (2, "b"),
        (3, None),
        (4, None),
        (5, "a"),
        (6, "a"),
    ]
    assert all(
        json.loads(paths[name].read_text().splitlines()[line_no - 1])
        == payloads[offset]
        for offset, _, name, line_no in index_rows
    )
    assert [
        json.loads(line)["price"]
        for _, line in values(archive.fetch("a"), "msg_offset", "line")
    ] == [100, 2, 3]


@pytest.mark.parametrize(("junk_at", "sales"), [(0, 100), (1, 100), (2, 200)])
def test_replayed_gold_matches_streamed_gold(spark, lake, tmp_path, junk_at, sales):
    payloads = [make_order("a", 10), make_order(None, 20), make_order("b", 130)]
    payloads.insert(junk_at, b"junk")
    stream = FileStreamInput(spark, tmp_path, MESSAGE_SCHEMA).add(
        *(make_message(*entry) for entry in enumerate(payloads))
    )
    archive = Archive(
        spark, lake.folder("archive"), max_records=1, in_arrival_order=True
    )
    recovered_lake = Lake.scratch(spark)
    drain_layers(stream, lake)
    archive_jsonl(stream, archive).awaitTermination()
    replay_archive(archive.lines(), recovered_lake, archive.gaps())
    closed_windows = [
        values(target.gold.read(), "window_start", "total_sales")[0]
        for target in (lake, recovered_lake)
    ]
    assert closed_windows == [(at(0), sales)] * 2


def test_backfill_appends_each_missing_order_once(spark, lake):
    lake.bronze.replace(make_df(spark, BRONZE_SCHEMA, [make_bronze_row(7, "known")]))
    archived = [
        ("b", make_order("missed", price=2)),
        ("a", make_order("missed", price=1)),
        ("c", make_order("known")),
        ("d", []),
    ]
    lines_df = make_df(
        spark,
        TEXT_LINE_SCHEMA,
        [(name, 1, json.dumps(payload)) for name, payload in archived],
    )
    assert values(backfill_bronze(lines_df, lake.bronze), "order_id", "file_name") == [
        ("missed", "a")
    ]
    assert values(backfill_bronze(lines_df, lake.bronze)) == []
    assert values(lake.bronze.read(), "ingest_seq", "order_id", "price") == [
        (7, "known", 100),
        (8, "missed", 1),
    ]


def test_compaction_preserves_line_order_and_rerun_adds_no_duplicates(spark, tmp_path):
    file_names = [
        *(
            f"orders_20240101_{suffix}.jsonl"
            for suffix in ("000500_aa", "005900_bb", "010000_cc")
        ),
        "x",
    ]
    lines = ['{"đ": 1}', '{"đ": 1}', "", " not json ", *map(str, range(96))]
    lines_df = make_df(
        spark,
        TEXT_LINE_SCHEMA,
        [
            (name, line_no, text)
            for name in file_names
            for line_no, text in enumerate(lines)
        ][::-1],
    )
    for file_bytes in (10**6, 300):
        compact_archive(lines_df, str(tmp_path), file_bytes)

    assert [
        line
        for _, line in values(read_compacted(spark, str(tmp_path)), "line_no", "line")
    ] == lines * 4
    version_dirs = sorted(tmp_path.glob("version=*"))
    large_file_partitions, small_file_partitions = (
        sorted(path.parent.name for path in version_dir.glob("*/part-*"))
        for version_dir in version_dirs
    )
    assert large_file_partitions == [
        "hour=20240101_00",
        "hour=20240101_01",
        "hour=unknown",
    ]
    assert len(small_file_partitions) > len(large_file_partitions)
