"""Tests for the table and scratch storage guarantees that jobs rely on."""

import dataclasses
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException, StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from ordertide.sources.delta import DeltaTable
from ordertide.sources.lake import TABLE_FORMATS, Lake
from ordertide.sources.scratch import (
    materialize,
    scratch_folder,
    short_lived_scratch,
    stored,
)
from ordertide.sources.tables import CheckFailedError, Load, SourceRewrittenError
from ordertide.streaming.runner import TRIGGER_DRAIN, StreamGroup, append_stream
from tests.builders import make_df, values

KEY_VALUE_SCHEMA = "key string, value long"


@pytest.fixture(params=TABLE_FORMATS)
def lake(request, spark, tmp_path):
    if request.param == "delta" and "DeltaSparkSessionExtension" not in spark.conf.get(
        "spark.sql.extensions", ""
    ):
        pytest.skip("the session has no Delta connector")
    return Lake(spark, str(tmp_path / "lake"), request.param)


def test_append_is_idempotent_per_load(spark, lake):
    table = lake.table("pairs")
    for load_number, value in [(0, 1), (0, 2), (1, 3)]:
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", value)]), Load("job", load_number)
        )
    assert values(table.read(), "value") == [1, 3]


def test_reads_have_snapshot_isolation(spark, lake):
    table = lake.table("pairs")
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    first_df = table.read()
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    second_df = table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("c", 3)]))
    assert values(
        first_df.distinct().union(second_df.distinct()).union(table.read()), "key"
    ) == ["a", "a", "b", "c"]


@pytest.mark.parametrize("write", ["append", "replace", "upsert"])
def test_failed_write_preserves_existing_rows_and_cleans_up_staging(spark, lake, write):
    table = lake.table("pairs")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    value = when(col("id") < 3, col("id")).otherwise(raise_error("lost a task"))
    failing_df = spark.range(4, numPartitions=1).select(
        lit("a").alias("key"), value.alias("value")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost a task"):
        getattr(table, write)(failing_df, *([["key"]] if write == "upsert" else []))
    assert values(table.read()) == [("a", 1)]
    assert not list(Path(table.path).glob("_staging/*"))


def test_rows_that_fail_validation_are_not_published(spark, lake):
    def fail_validation(staged_df):
        raise CheckFailedError(str(values(staged_df)))

    table = lake.table("pairs")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(CheckFailedError, match="'b', 2"):
        table.replace(
            make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), check=fail_validation
        )
    assert values(table.read()) == [("a", 1)]


def test_upsert_keeps_latest_value_per_key(spark, lake):
    table = lake.table("pairs")
    expected = {"a": 0, None: 0, "z": 0}
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    for changes in [{"a": 1, "b": 1}, {None: 2, "b": None}, {"a": 3}, {"c": 4}]:
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, changes.items()), ["key"])
        expected |= changes
        actual = values(table.read())
        assert (len(actual), dict(actual)) == (len(expected), expected)


def test_upsert_deletes_flagged_keys(spark, lake):
    table = lake.table("pairs")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)]))
    table.upsert(
        make_df(
            spark,
            f"{KEY_VALUE_SCHEMA}, gone boolean",
            [("a", 2, True), ("c", 2, True), ("d", 2, False)],
        ),
        ["key"],
        "gone",
    )
    assert values(table.read()) == [("b", 1), ("d", 2)]


def test_batch_reads_and_new_streams_include_upserts_and_later_appends(spark, lake):
    table = lake.table("pairs")
    sink = lake.table("copy")
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]), ["key"])
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 3)]))
    append_stream(table.read_stream(), sink).awaitTermination()
    assert values(table.read()) == values(sink.read()) == [("a", 2), ("a", 3), ("b", 2)]


@pytest.mark.parametrize("trigger", [TRIGGER_DRAIN, "200 milliseconds"])
def test_stream_fails_when_source_is_rewritten(spark, lake, trigger):
    table = lake.table("pairs")
    sink = lake.table("copy")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with StreamGroup(append_stream(table.read_stream(), sink, trigger)) as streams:
        streams.catch_up()
        table.replace(table.read())
        with pytest.raises((SourceRewrittenError, StreamingQueryException)):
            (
                StreamGroup(append_stream(table.read_stream(), sink))
                if trigger == TRIGGER_DRAIN
                else streams
            ).wait()
    assert values(sink.read()) == [("a", 1)]


def test_table_accepts_batch_loads_and_streams_with_separate_checkpoints(spark, lake):
    source = lake.table("source")
    shared_table = lake.table("shared", partition_by=["key"])
    sink = lake.table("copy")
    source.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    shared_table.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    with StreamGroup(
        append_stream(shared_table.read_stream(), sink, "200 milliseconds")
    ) as downstream:
        downstream.catch_up()
        for checkpoint in ("first", "second", "first"):
            target = dataclasses.replace(
                shared_table, checkpoint=lake.folder(checkpoint)
            )
            append_stream(source.read_stream(), target).awaitTermination()
        downstream.catch_up()
    assert (
        values(shared_table.read())
        == values(sink.read())
        == [("a", 1), ("a", 1), ("b", 2)]
    )


def test_append_rejects_schema_mismatch(spark, lake):
    table = lake.table("pairs")
    table.create(make_df(spark, KEY_VALUE_SCHEMA, []).schema)
    with pytest.raises((ValueError, AnalysisException), match="value"):
        table.append(make_df(spark, "key string, value double", [("a", 1.5)]))
    assert values(table.read()) == []


def test_checkpoint_location_is_under_table_path_unless_overridden(spark):
    assert Lake(spark, "/lake").gold.checkpoint_location == "/lake/gold/_checkpoint"
    assert (
        Lake(spark, "/lake", checkpoints="/progress").gold.checkpoint_location
        == "/progress/gold"
    )


def test_delta_upsert_generates_valid_null_safe_merge(spark):
    statement = (
        DeltaTable(spark, "/lake/go`ld")
        .merge_statement(["region", "day"], "gone")
        .format(changes="changes")
    )
    parsed_plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    assert parsed_plan.nodeName() == "MergeIntoTable"
    assert statement.count("<=>") == 2


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "rows")
    second_path = scratch_folder(spark, "rows")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert values(outer_df) == [0, 1, 2]


def test_stored_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    @stored
    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].select((2 * col("id")).alias("id"))

    assert values(double_ids(spark.range(3))) == [0, 2, 4]
    assert not Path(intermediate_dfs[0].inputFiles()[0].removeprefix("file:")).exists()
