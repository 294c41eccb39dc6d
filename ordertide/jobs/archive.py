"""Archive backfill, replay and compaction. Each job takes rows with `file_name`, `line_no` and `line`."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    split,
    struct,
    substring_index,
    translate,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ordertide.functions.times import HOUR, floor_time, format_utc
from ordertide.jobs.rebuild import rebuild_gold
from ordertide.operators.bronze import parse_order_fields
from ordertide.operators.keyed import first_per_new_key
from ordertide.operators.silver import clean_orders, drop_incomplete_rows
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import ORDER_FIELDS
from ordertide.sources import files
from ordertide.sources.archive import parse_file_timestamp
from ordertide.sources.lake import Lake
from ordertide.sources.lines import read_lines
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import CheckFailedError, Table

FILE_BYTES = 128 * 2**20
_LOCATION_COLUMNS = ("file_name", "line_no")


def backfill_bronze(lines: DataFrame, bronze: Table) -> DataFrame:
    """Append the first archived record of each order missing from bronze, and return them with their locations."""
    existing = bronze.read()
    archived = drop_incomplete_rows(
        lines.select(parse_order_fields(col("line")), *_LOCATION_COLUMNS), ["order_id"]
    )
    missing = materialize(
        first_per_new_key(archived, existing, ["order_id"], _LOCATION_COLUMNS)
    )
    ingest_columns = _next_ingest_seq(existing).alias(
        "ingest_seq"
    ), current_timestamp().alias("ingested_at")
    bronze.append(missing.select(*ingest_columns, *ORDER_FIELDS))
    return missing


def replay_archive(lines: DataFrame, lake: Lake, gaps: DataFrame | None = None) -> None:
    """Rebuild bronze, silver and gold from the archive, including the latest windows.

    `gaps` identifies the lines after which payloads were rejected. A row of nulls is inserted for each, matching what
    those payloads produced in the live bronze table, where the first one claims the null order id in deduplication.
    """
    positioned_lines = lines.select(
        "file_name", (2 * col("line_no")).alias("position"), "line"
    )
    if gaps is not None:
        positioned_lines = positioned_lines.union(
            gaps.select("file_name", 2 * col("line_no") + 1, lit(None))
        )
    ingest_columns = struct("file_name", "position").alias(
        "ingest_seq"
    ), parse_file_timestamp(col("file_name")).alias("ingested_at")
    lake.bronze.replace(
        positioned_lines.select(*ingest_columns, parse_order_fields(col("line")))
    )
    lake.silver.replace(clean_orders(lake.bronze.read()))
    rebuild_gold(lake.silver.read(), lake.gold)


def compact_archive(
    lines: DataFrame, folder: str, target_file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the lines, unchanged and in order, into files of about `target_file_bytes`, and return the manifest.

    Output goes to `<folder>/version=N/hour=.../`. It is published as the next version once its line
    and byte counts match the source, and supersedes the previous version. See `read_compacted`.
    """
    spark = lines.sparkSession
    lines_with_hour = lines.withColumn(
        "archive_hour", floor_time(parse_file_timestamp(col("file_name")), HOUR)
    )
    manifest = materialize(_build_manifest(lines_with_hour))
    total_bytes = (
        manifest.agg(F.sum(col("byte_count") + col("line_count"))).first()[0] or 1
    )

    labelled = lines_with_hour.select(
        _hour_label().alias("hour"), *_LOCATION_COLUMNS, "line"
    )
    repartitioned = labelled.repartitionByRange(
        math.ceil(total_bytes / target_file_bytes), "hour", *_LOCATION_COLUMNS
    )
    with files.staging(spark, folder) as staging_path:
        repartitioned.sortWithinPartitions("hour", *_LOCATION_COLUMNS).select(
            "line", "hour"
        ).write.partitionBy("hour").text(staging_path)
        _validate_staged_files(spark, staging_path, manifest)
        files.publish_next(spark, staging_path, folder, "version=")
    return manifest.drop("line_ends")


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest compacted version, with lines numbered in their original order."""
    return read_lines(
        spark, files.get_latest_published(spark, folder, "version="), across_files=True
    )


def _next_ingest_seq(bronze: DataFrame) -> Column:
    """Generate unique `ingest_seq` values that sort after the existing ones."""
    row_id = monotonically_increasing_id()
    seq_type = bronze.schema["ingest_seq"].dataType
    max_seq = global_aggregate(bronze, F.max("ingest_seq"))
    if not isinstance(seq_type, StructType):
        return zeroifnull(max_seq) + 1 + row_id
    *prefix_fields, offset_field = seq_type.names
    # Start far above real offsets to avoid collisions with future messages.
    synthetic_offset = greatest(max_seq[offset_field] + 1, lit(2**62)) + row_id
    return struct(
        *(max_seq[name].alias(name) for name in prefix_fields),
        synthetic_offset.alias(offset_field),
    )


def _build_manifest(lines_with_hour: DataFrame) -> DataFrame:
    # Count distinct lines by SHA-256 digest to avoid shuffling full payloads.
    line_stats = lines_with_hour.select(
        "archive_hour",
        "file_name",
        unhex(sha2("line", 256)).alias("digest"),
        octet_length("line").alias("bytes"),
        when(col("line").contains("\n"), size(split("line", "\n")))
        .otherwise(1)
        .alias("line_ends"),
    )
    return line_stats.groupBy("archive_hour").agg(
        count_distinct("file_name").alias("source_files"),
        count("*").alias("line_count"),
        count_distinct("digest").alias("distinct_lines"),
        F.sum("bytes").alias("byte_count"),
        F.sum("line_ends").alias("line_ends"),
    )


def _hour_label() -> Column:
    """Format `archive_hour` as a partition value, like `20250131_08`."""
    return coalesce(
        translate(substring_index(format_utc("archive_hour"), ":", 1), " -", "_"),
        lit("unknown"),
    )


def _validate_staged_files(
    spark: SparkSession, staging_path: str, manifest: DataFrame
) -> None:
    file_stats = (
        spark.read.schema("value string, hour string")
        .text(staging_path, lineSep="\n")
        .groupBy("hour", "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    actual = file_stats.select(
        "hour", col("count").alias("lines"), col("file_size").alias("bytes")
    )
    negated_expected = manifest.select(
        _hour_label(), -col("line_ends"), -(col("byte_count") + col("line_count"))
    )
    differences = (
        actual.union(negated_expected)
        .groupBy("hour")
        .agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"))
    )
    mismatch = differences.filter((col("lines") != 0) | (col("bytes") != 0)).first()
    if mismatch:
        raise CheckFailedError(
            f"hour {mismatch.hour} is off by {mismatch.lines} lines and {mismatch.bytes} bytes"
        )
