"""Tests for sharding by extendible hashing."""

import random
from collections import Counter

import xxhash

from ordertide.llm.sharding import assign_shards, build_shard_directory, write_shards
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    with_clashing_columns,
)


def make_random_length_docs(count):
    rng = random.Random(1)
    return [(doc_id, "é" * rng.randint(0, 50)) for doc_id in range(count)]


def assign_shards_sequentially(rows, max_bytes, prefix=""):
    """Return the expected shard for each document ID by recursively splitting one bucket at a time."""
    if (
        sum(len(text.encode()) for _, text in rows) <= max_bytes
        or len({doc_id for doc_id, _ in rows}) == 1
    ):
        return {doc_id: f"s{prefix}" for doc_id, _ in rows}
    bits = [
        f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"[len(prefix)]
        for doc_id, _ in rows
    ]
    left_shards, right_shards = (
        assign_shards_sequentially(
            [row for row, row_bit in zip(rows, bits) if row_bit == bit],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    )
    return left_shards | right_shards


def get_shard_assignments(docs_df, max_bytes):
    return {
        row.doc_id: row.shard
        for row in assign_shards(
            docs_df, build_shard_directory(docs_df, max_bytes)
        ).collect()
    }


def test_splits_only_oversized_buckets_at_any_depth(big_data_spark):
    result = get_shard_assignments(
        make_documents(big_data_spark, make_random_length_docs(2000)), 90
    )
    assert (
        result == assign_shards_sequentially(make_random_length_docs(2000), 90)
        and max(map(len, result.values())) > 12
    )


def test_adding_documents_preserves_existing_shard_prefixes(spark):
    before, after = (
        get_shard_assignments(
            make_documents(spark, make_random_length_docs(count)), 2000
        )
        for count in (500, 650)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 500


def test_written_shards_keep_all_rows_and_respect_size_limit_unless_unsplittable(
    spark, tmp_path
):
    null_id_rows = [(None, f"{i:99}") for i in range(30)]
    rows = [
        *make_random_length_docs(60),
        (70, None),
        (71, "x" * 200_000),
        *[(72, "same" * 20)] * 9,
        *null_id_rows,
    ]
    directory = write_shards(
        with_clashing_columns(make_documents(spark, rows), "shard"), str(tmp_path), 500
    ).collect()
    written = spark.read.parquet(f"{tmp_path}/documents").collect()
    assert Counter(row[:2] for row in written) == Counter(rows)
    assert {row.doc_id for row in written if row.shard_bytes > 500} == {71, 72}
    assert all(
        sum(doc.n_bytes for doc in written if doc.shard == row.shard) == row.shard_bytes
        for row in written
    )
    assert sorted(entry.n_docs for entry in directory if entry.oversized) == [1, 9]
    assert_passed_through(written)


def test_small_corpus_has_one_shard_and_empty_corpus_has_none(spark, tmp_path):
    assert set(
        get_shard_assignments(
            make_documents(spark, make_random_length_docs(5)), 10**6
        ).values()
    ) == {"s"}
    assert write_shards(make_documents(spark, []), str(tmp_path), 10).collect() == []
