"""Edge-case tests for the timestamp and numeric column functions."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from ordertide.functions.numbers import parse_decimal, parse_whole_part
from ordertide.functions.times import (
    HOUR,
    floor_time,
    format_iso_time,
    week_start,
    parse_iso_time,
    utc_date,
)
from tests.builders import at, make_df, collect_dicts


def apply_column_function(spark, function, data_type, inputs):
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return {
        row["given"]: row["result"]
        for row in collect_dicts(df.withColumn("result", function(col("given"))))
    }


def test_parse_iso_time_applies_offsets_and_defaults_to_utc(spark):
    expected = {
        "2024-01-01T00:00:05.123456+00:00": at(5.123456),
        "2024-01-01T07:00:30+07:00": at(30),
        "2023-12-31T20:30:00-0330": at(0),
        "2024-01-01T00:00:05Z": at(5),
        "2024-01-01 00:00:05.5": at(5.5),
        "2024-01-01T00:01": at(60),
        "2024-01-01T07:01+07": at(60),
        "2024-01-01T00:00:00.1234569Z": at(0.123456),
    }
    assert apply_column_function(spark, parse_iso_time, "string", expected) == expected


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "now",
        "2024",
        "10:30",
        "1704067200",
        "03/03/2025 09:15",
        "2023-02-29T00:00:00Z",
    ]
    inputs += [
        "2024-01-01T25:00:00",
        "2024-01-01T00:00:00+25:00",
        "2024-01-01T00:00:00 Asia/Saigon",
    ]
    assert apply_column_function(
        spark, parse_iso_time, "string", inputs
    ) == dict.fromkeys(inputs)


def test_format_iso_time_matches_python_isoformat(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    timestamps = [
        at(0),
        at(0.12),
        at(0.000001),
        dst_gap_time,
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    assert apply_column_function(spark, format_iso_time, "timestamp", timestamps) == {
        ts: ts.isoformat() for ts in timestamps
    }


def test_hour_and_week_truncation_uses_utc(spark):
    expected_hours = {at(-0.000001): at(hours=-1), at(0): at(0), at(3599.999999): at(0)}
    assert (
        apply_column_function(
            spark, lambda ts: floor_time(ts, HOUR), "timestamp", expected_hours
        )
        == expected_hours
    )
    expected_weeks = {
        at(-1): date(2023, 12, 25),
        at(0): date(2024, 1, 1),
        at(days=7, seconds=-1): date(2024, 1, 1),
    }
    assert (
        apply_column_function(
            spark, lambda ts: week_start(utc_date(ts)), "timestamp", expected_weeks
        )
        == expected_weeks
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    expected = {"1": 1.0, "-.5": -0.5, "+2.": 2.0} | dict.fromkeys(
        ["", " 1", "1\n", "1d", "NaN", "1e3", "1,000", "."]
    )
    assert apply_column_function(spark, parse_decimal, "string", expected) == expected


def test_parse_whole_part_is_exact_within_int64_range(spark):
    expected = {
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "-1.9": -1,
        "-.9": 0,
        "x": None,
    }
    assert (
        apply_column_function(spark, parse_whole_part, "string", expected) == expected
    )
