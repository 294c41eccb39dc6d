"""Tests for suffix arrays and the byte-level substring deduplication built on them."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm.repeated_bytes import remove_repeated_bytes
from ordertide.llm.suffix_array import compute_lcp_array, merge_order, sort_suffixes
from tests.llm.brute_force import duplicate_masks, mask_to_spans
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_overlapping_corpus,
    with_clashing_columns,
)

byte_fragments = st.sampled_from([b"\0", b"a", b"\xff", b"abababababab", b"\0" * 9])
repetitive_bytes = st.lists(byte_fragments, min_size=1).map(b"".join)


@settings(deadline=None)
@given(repetitive_bytes, st.sampled_from([1, 5, 7, 8, 20, 50, 4000]))
def test_suffix_array_and_lcp_array(text, depth):
    data = np.frombuffer(text, np.uint8)
    order, rank = sort_suffixes(data, depth)
    prefixes = [text[pos : pos + depth] for pos in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, order, rank, depth).tolist() == expected


@given(
    st.lists(
        st.lists(st.binary(min_size=3, max_size=3), min_size=1).map(sorted), min_size=1
    )
)
def test_merges_sorted_runs(sorted_runs):
    strings = [string for run in sorted_runs for string in run]
    bounds = np.cumsum([0, *map(len, sorted_runs)])
    assert [
        strings[i]
        for i in merge_order(np.array(strings, "S3"), bounds[:-1], bounds[1:])
    ] == sorted(strings)


def assert_matches_brute_force(spark, rows, width, **options):
    docs_df = with_clashing_columns(make_documents(spark, rows), "repeats", "n_bytes")
    result = remove_repeated_bytes(docs_df, width, **options).collect()
    masks = dict(
        zip(
            rows,
            duplicate_masks(
                [(doc_id, (text or "").encode()) for doc_id, text in rows], width
            ),
        )
    )
    assert len(result) == len(rows)
    assert_passed_through(result)
    for row in result:
        mask = masks[row.doc_id, row.text]
        assert (row.n_bytes, row.n_removed, row.repeats) == (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row.kept_bytes == bytes(
            byte
            for byte, is_duplicate in zip((row.text or "").encode(), mask)
            if not is_duplicate
        )


@pytest.mark.parametrize("shard_bytes", [2**19, 3000])
def test_handles_duplicates_excerpts_and_edge_cases_within_and_across_shards(
    big_data_spark, shard_bytes
):
    assert_matches_brute_force(
        big_data_spark, make_overlapping_corpus(2), 50, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize("width", [1, 12])
def test_handles_two_character_alphabet(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("a\0", k=n % 70))) for n in range(140)]
    assert_matches_brute_force(spark, rows, width, shard_bytes=500)


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "-abcd-")]
    result = remove_repeated_bytes(make_documents(spark, rows), 4).collect()
    assert {row.doc_id: row.kept_bytes for row in result} == {
        1: b"abcd",
        2: b"efgh",
        3: b"cdef",
        4: b"--",
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    assert [
        row.n_bytes
        for row in remove_repeated_bytes(make_documents(spark, rows)).collect()
    ] == [0] * len(rows)
