"""Tests for homomorphic fingerprints."""

import random

import pytest
from pyspark.sql.functions import avg, lit

from ordertide.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_overlapping_corpus,
    with_clashing_columns,
)


def of(text):
    return fingerprint(lit(text).cast("string"))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(1)
    shuffled = [
        (doc_id, "\n".join(rng.choices(["a", "b", "a b", "é", ""], k=4)))
        for doc_id in range(200)
    ]
    rows = [
        *make_overlapping_corpus(5),
        *shuffled,
        (1, "a\n" * 2**16),
        (2, "a\n" * 2**17),
    ]
    result = with_fingerprints(
        with_clashing_columns(make_documents(spark, rows), "fingerprint")
    ).collect()
    pairs = {
        (tuple(sorted(filter(None, (row.text or "").split("\n")))), row.fingerprint)
        for row in result
    }
    assert len(result) == len(rows) and len(pairs) == len(dict(pairs)) == len(
        {digest for _, digest in pairs}
    )
    assert dict(pairs)[()] == "0" * 512
    assert_passed_through(result)


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edited = delete_paragraphs(
        insert_paragraphs(of("one\ntwo\ntwo"), lit("three\nfour")), lit("two\none")
    )
    emptied = delete_paragraphs(of("x"), lit("x"))
    result = (
        spark.range(1).select(edited, of("four\ntwo\nthree"), emptied, of(None)).first()
    )
    assert result[0] == result[1] != result[2] == result[3]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_text(trial, start):
        return "\n".join(f"{trial} {line}" for line in range(start, start + 20))

    rows = [
        (common, make_text(trial, 0), make_text(trial, 20 - common))
        for common in (0, 10, 18, 20)
        for trial in range(40)
    ]
    pairs_df = spark.createDataFrame(rows, "common int, one string, other string")
    similarity = estimate_similarity(
        fingerprint(pairs_df.one), fingerprint(pairs_df.other)
    )
    means = dict(pairs_df.groupBy("common").agg(avg(similarity)).collect())
    assert (
        means == pytest.approx({0: 0, 10: 0.5, 18: 0.9, 20: 1}, abs=0.08)
        and means[20] == 1
    )


def test_similarity_of_empty_and_null_fingerprints(spark):
    result_df = spark.range(1).select(
        estimate_similarity(of(""), of(None)),
        estimate_similarity(of(""), of("a")),
        estimate_similarity(of("a"), lit(None)),
    )
    assert tuple(result_df.first()) == (1, 0, None)


def test_empty_table(spark):
    assert with_fingerprints(make_documents(spark, [])).collect() == []
