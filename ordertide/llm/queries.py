"""Queries that run the corpus operators with production settings on the full tables in a data folder.

The folder contains `documents`, `labels` and `benchmark` as `<name>.parquet`. Output files are written under
`spark.checkpoint.dir`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    zeroifnull,
)

from ordertide.llm.decontamination import find_benchmark_leaks
from ordertide.llm.jaccard import link_near_duplicates
from ordertide.llm.mixing import plan_mix, round_robin_weights
from ordertide.llm.pii import find_personal_data
from ordertide.llm.pii_rules import BASE_KINDS
from ordertide.llm.repeated_bytes import remove_repeated_bytes
from ordertide.llm.sharding import write_shards
from ordertide.llm.substrings import remove_repeated_passages
from ordertide.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from ordertide.llm.toxicity import mark_toxic
from ordertide.sources.scratch import scratch_folder

SHARD_BYTES = 2**24
TOKENIZER, END_ID = "word_bpe_49k.json", 2
HIGH_TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    return plan_mix(docs, round_robin_weights(5, 2, 1), scale=1.5, max_epochs=2)


def standard_token_files(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files to `output` or scratch space, then read back each document's location, length and checksum."""
    spark = docs.sparkSession
    folder = output or scratch_folder(spark, "tokens")
    write_token_files(
        docs, folder, resolve_tokenizer_path(TOKENIZER), END_ID, word_by_word=True
    )
    return read_token_files(spark, folder, with_ids=False)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return per-document counts and a hash of the kept words."""
    deduped_df = remove_repeated_passages(read_table(spark, folder))
    digest = sha2(trim(regexp_replace("kept_text", r"\s{2,}+|[\t-\r]", " ")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document in the standard mix."""
    return standard_mix(read_table(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on two thirds of the labels and holding out the rest for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scored_df = mark_toxic(
        read_table(spark, folder),
        read_table(spark, folder, "labels").filter(~is_held_out),
    )
    predicted = (col("score") >= HIGH_TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a hash of the kept bytes."""
    deduped_df = remove_repeated_bytes(read_table(spark, folder))
    n_spans = size("repeats").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files for the full corpus and read back each document's metadata."""
    return standard_token_files(read_table(spark, folder))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and link count."""
    return link_near_duplicates(read_table(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its base (rule-based) spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    pii_df = find_personal_data(read_table(spark, folder)).withColumn(
        "base", base_spans
    )
    return pii_df.select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in BASE_KINDS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards and read back each document's shard assignment."""
    shard_dir = scratch_folder(spark, "shards")
    write_shards(read_table(spark, folder), shard_dir, SHARD_BYTES)
    return spark.read.schema(
        "doc_id long, n_bytes long, shard_bytes long, shard string"
    ).parquet(f"{shard_dir}/documents")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, maximum similarity and item ids."""
    leaks_df = find_benchmark_leaks(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(array_max("leaks.similarity")).alias("similarity"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )
