"""Tests for the T-occurrence search and the Jaccard similarity join."""

import random
from fractions import Fraction

import numpy as np
import pytest

from ordertide.llm.divide_skip import InvertedIndex, merge_skip
from ordertide.llm.jaccard import drop_near_duplicates, link_near_duplicates
from tests.llm.brute_force import near_duplicates
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_overlapping_corpus,
    with_clashing_columns,
)


def test_merge_skip_applies_posting_list_weights():
    posting_lists = [[1, 3, 5, 9], [3, 4, 9], [2, 9], []]
    weights = [1, 2, 1, 5]
    assert [
        merge_skip(posting_lists, weights, threshold) for threshold in (3, 4, 5)
    ] == [[3, 9], [9], []]


@pytest.mark.parametrize("n_sets", [1, 6, 80])
def test_search_finds_every_set_with_the_required_overlap(n_sets):
    rng = random.Random(n_sets)
    sets = [
        {0} | {token for token in range(60) if rng.random() < token / 60}
        for _ in range(n_sets)
    ]
    index = InvertedIndex([np.array(sorted(tokens), np.uint64) for tokens in sets])
    for _ in range(200):
        query = set(rng.sample(range(70), rng.randint(1, 40)))
        min_overlap = rng.randint(1, len(query))
        result = dict(
            zip(*index.search(np.array(sorted(query), np.uint64), min_overlap))
        )
        assert result == {
            i: len(tokens & query)
            for i, tokens in enumerate(sets)
            if len(tokens & query) >= min_overlap
        }


@pytest.mark.parametrize(
    ("count_links", "tile_shingles"), [(True, 10**6), (True, 1000), (False, 1000)]
)
def test_matches_brute_force_on_duplicates_transitive_links_and_edge_cases(
    spark, count_links, tile_shingles
):
    rows = make_overlapping_corpus(3)
    docs_df = with_clashing_columns(make_documents(spark, rows), "component_id")
    result = link_near_duplicates(
        docs_df, count_links=count_links, tile_shingles=tile_shingles
    ).collect()
    expected = near_duplicates(rows)
    assert len(result) == len(rows)
    assert_passed_through(result)
    for row in result:
        n_shingles, component_id, n_links = expected[row.doc_id, row.text or ""]
        assert (row.n_shingles, row.component_id) == (n_shingles, component_id)
        assert not count_links or row.n_links == n_links


def test_repeated_candidate_pairs_count_as_one_link(big_data_spark):
    rng = random.Random(5)
    rows = [
        (n, " ".join(str(n + rng.randrange(25)) for _ in range(8))) for n in range(300)
    ]
    result = link_near_duplicates(
        make_documents(big_data_spark, rows), 0.3, 1
    ).collect()
    assert {(row.doc_id, row.text): row[2:] for row in result} == near_duplicates(
        rows, 1, Fraction(3, 10)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(7, "a b c d e f g"), (8, "A b c d e f g h"), (9, "a b c d e f")]
    result = link_near_duplicates(make_documents(spark, rows)).collect()
    assert {row.doc_id: row[2:] for row in result} == {
        7: (3, 7, 1),
        8: (4, 7, 1),
        9: (2, 9, 0),
    }


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b"),
        (3, "A b"),
        (3, "A b"),
        (None, "a b"),
        (6, None),
        (7, ""),
        (7, ""),
        (None, "alone"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows), "component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == [
        (3, "A b"),
        (6, None),
        (7, ""),
        (None, "alone"),
    ]


def test_empty_table(spark):
    assert link_near_duplicates(make_documents(spark, [])).collect() == []
