"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the previous stage's output, and the data folder with the `labels` and `benchmark` tables.
All stages but the last preserve their input columns. See the operators in `ordertide.llm` for how nulls, ties and
duplicate rows are handled. Every stage accepts an empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, when

from ordertide.llm.decontamination import find_benchmark_leaks
from ordertide.llm.jaccard import drop_near_duplicates
from ordertide.llm.mixing import apply_mix_plan
from ordertide.llm.queries import read_table, standard_mix, standard_token_files
from ordertide.llm.toxicity import mark_toxic
from ordertide.session import build_session
from ordertide.sources.scratch import scratch_folder, short_lived_scratch, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as an empty string."""
    flagged_df = mark_toxic(
        _with_row_struct(docs, "lang"), read_table(spark, sf_dir, "labels")
    )
    return flagged_df.filter(~col("rejected")).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts never match."""
    flagged_df = find_benchmark_leaks(
        _with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix plan. Texts with no words are dropped.

    The document that crosses a source's budget is truncated to fit, and its `n_chars` is updated.
    """
    mixed_df = apply_mix_plan(standard_mix(_with_row_struct(docs, "source")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        is_truncated = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(is_truncated, n_chars).otherwise(col("row.n_chars"))
        )
    return mixed_df.select(row.alias("row")).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files, then read back each row's `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    return standard_token_files(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Take the folder's `documents` through all stages, storing what each returns under `spark.checkpoint.dir`.

    A stage's rows are freed once the next has stored its own, so at most two copies of the corpus lie there at a time,
    and none after a failure. The token files stay there, unless `output` names a new folder for them.
    """
    *preprocessing_stages, final_stage = (stage for _, stage in STAGES)
    write_stage = partial(final_stage, output=output or scratch_folder(spark, "tokens"))
    return _apply_stages(
        read_table(spark, sf_dir), [*preprocessing_stages, write_stage], sf_dir
    )


def main() -> None:
    """Run the pipeline from the command line or spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    with build_session() as spark, short_lived_scratch(spark):
        run(spark, arguments.data, arguments.output).agg(
            count("*").alias("documents"), F.sum("n_tokens")
        ).show()


@stored
def _apply_stages(docs: DataFrame, stages: Sequence[Stage], sf_dir: str) -> DataFrame:
    """Apply the stages recursively, so each stage's output is cleaned up with the next stage's intermediate results."""
    *upstream_stages, final_stage = stages
    return final_stage(
        docs.sparkSession,
        _apply_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


def _with_row_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns, plus a `row` struct that protects the originals from being overwritten."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("row"))


if __name__ == "__main__":
    main()
