"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard holds the documents whose hash starts with its prefix. Only buckets over the size limit are split on an
additional bit, so documents in all other shards keep their assignment as the corpus grows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.functions.numbers import sum_measures
from ordertide.llm.corpus import annotate_by, stored, temp_column_name, text_or_empty
from ordertide.operators.joins import lookup
from ordertide.sources.scratch import materialize

HASH_BITS = 60
# Number of split levels resolved in one pass over the document sizes.
_BITS_PER_PASS = 10


def build_shard_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per non-empty shard with its hash `prefix`, prefix `depth`, `n_docs` and `n_bytes` of text.

    Rows with the same id always share a shard. If they alone exceed `max_bytes`, as one very long text can, they get a
    dedicated shard flagged as `oversized`. Rows with a null id are hashed by their text.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    return _split_buckets(
        docs.select(_id_hash().alias("hash"), _text_bytes().alias("n_bytes")), max_bytes
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `n_bytes` (0 for null text), `shard` (`s` followed by the prefix bits) and `shard_bytes` to each row.

    The shard is null for a row added after the directory was built if its bucket was empty at that time.
    """
    min_depth = directory.agg(zeroifnull(F.min("depth"))).first()[0]
    slot = expr(f"shiftright(prefix, depth - {min_depth})").alias("slot")
    slots = directory.groupBy(slot).agg(
        collect_list(struct("depth", "prefix", "n_bytes")).alias("buckets")
    )
    hash_col_name = temp_column_name()

    def build_shard_columns(entry: Column) -> dict[str, Column]:
        bucket = get(
            F.filter(
                entry["buckets"],
                lambda candidate: _hash_prefix(col(hash_col_name), candidate["depth"])
                == candidate["prefix"],
            ),
            0,
        )
        shard_name = concat(
            lit("s"), lpad(F.bin(bucket["prefix"]), bucket["depth"], "0")
        )
        return {"shard": shard_name, "shard_bytes": bucket["n_bytes"]}

    hashed_docs = docs.withColumns(
        {"n_bytes": _text_bytes(), hash_col_name: _id_hash()}
    )
    return annotate_by(
        hashed_docs,
        {"slot": _hash_prefix(col(hash_col_name), lit(min_depth))},
        slots,
        build_shard_columns,
    )


def write_shards(docs: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Write the rows as Parquet under `documents/shard=<name>` in a new folder, and return the shard directory.

    The `directory` table is written last, so its presence marks the output as complete.
    """
    directory = build_shard_directory(docs, max_bytes)
    writer = (
        assign_shards(docs, directory)
        .repartition("shard")
        .write.option("compression", "zstd")
    )
    writer.partitionBy("shard").parquet(f"{folder}/documents")
    directory.write.parquet(f"{folder}/directory")
    return directory


def _id_hash() -> Column:
    shard_key = when(col("doc_id").isNull(), xxhash64(text_or_empty())).otherwise(
        col("doc_id").cast("long")
    )
    return shiftrightunsigned(xxhash64(shard_key), 64 - HASH_BITS)


def _text_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long")


def _hash_prefix(hash_col: Column, depth: Column) -> Column:
    return call_function("shiftright", hash_col, HASH_BITS - depth)


@stored
def _split_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    pending, final_buckets = materialize(sizes), []
    for min_depth in range(0, HASH_BITS, _BITS_PER_PASS):
        cell = _hash_prefix(col("hash"), lit(min_depth + _BITS_PER_PASS))
        buckets = materialize(
            _assign_cells_to_buckets(
                pending.withColumn("cell", cell), min_depth, max_bytes
            )
        )
        final_buckets.append(
            buckets.filter("bucket IS NOT NULL").select("bucket.*").distinct()
        )
        cells_to_split = buckets.filter("bucket IS NULL").select("cell")
        if cells_to_split.isEmpty():
            break
        pending = materialize(
            lookup(
                pending.withColumn("cell", cell), cells_to_split, ["cell"], "left_semi"
            ).drop("cell")
        )
    return reduce(DataFrame.union, final_buckets).withColumn(
        "oversized", col("n_bytes") > max_bytes
    )


def _assign_cells_to_buckets(
    sizes: DataFrame, min_depth: int, max_bytes: int
) -> DataFrame:
    """Map each cell to the shallowest enclosing `bucket` of at least `min_depth` that needs no split, or null."""
    cells = sizes.groupBy("cell").agg(
        count("*").alias("n_docs"),
        *sum_measures("n_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    levels = cells.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(min_depth + _BITS_PER_PASS)))
    )
    bucket_window = Window.partitionBy("depth", "prefix")
    totals = {name: F.sum(name).over(bucket_window) for name in ("n_docs", "n_bytes")}
    totals["is_one_key"] = F.min("low").over(bucket_window) == F.max("high").over(
        bucket_window
    )
    needs_no_split = (col("n_bytes") <= max_bytes) | col("is_one_key")
    bucket = when(needs_no_split, struct("depth", "prefix", "n_docs", "n_bytes"))
    bucket_stats = levels.withColumn(
        "prefix", _hash_prefix(col("low"), col("depth"))
    ).withColumns(totals)
    return bucket_stats.groupBy("cell").agg(F.min(bucket).alias("bucket"))
