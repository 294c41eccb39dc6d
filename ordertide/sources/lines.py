"""Read text files with line numbers, for CSV exports and the JSON Lines archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    split_part,
)

from ordertide.operators.joins import lookup
from ordertide.operators.ordered import running
from ordertide.sources.scratch import materialize


def read_lines(
    spark: SparkSession,
    path: str,
    across_files: bool = False,
    skipping: str | None = None,
) -> DataFrame:
    """Read UTF-8 files under `path` as `file_name`, `line_no` and `line`, excluding directories named `skipping`.

    Line numbers start at 1 in each file or, with `across_files`, continue across files in path
    order. Large files are still read in parallel: each task numbers its own block, and only the
    per-block line counts need a cumulative sum.
    """
    raw_df = spark.read.option("recursiveFileLookup", True).text(path)
    if skipping:
        raw_df = raw_df.filter(
            split_part("_metadata.file_path", lit("/"), lit(-2)) != skipping
        )
    lines_df = materialize(
        raw_df.select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        )
    )
    block_cols = ["file_path", "block"]
    block_stats_df = lines_df.groupBy(*block_cols).agg(
        count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    partition_cols, order_cols = (
        ([], block_cols) if across_files else (["file_path"], ["block"])
    )
    cumulative_df = running(
        block_stats_df, partition_cols, order_cols, sums={"last_line_no": col("lines")}
    )
    offsets_df = cumulative_df.select(
        *block_cols, (col("last_line_no") - col("last_row_id")).alias("shift")
    )
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return lookup(lines_df, offsets_df, block_cols).select("file_name", line_no, "line")
