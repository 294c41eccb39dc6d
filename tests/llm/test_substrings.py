"""Tests for word-level substring deduplication."""

import random

import pytest

from ordertide.llm.substrings import remove_repeated_passages
from tests.llm.brute_force import duplicate_masks, mask_to_spans, words_of
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_overlapping_corpus,
    random_words,
    with_clashing_columns,
)


def assert_matches_brute_force(spark, rows, width):
    docs_df = with_clashing_columns(make_documents(spark, rows), "repeats", "n_words")
    result = remove_repeated_passages(docs_df, width).collect()
    masks = dict(
        zip(
            rows,
            duplicate_masks(
                [(doc_id, tuple(words_of(text))) for doc_id, text in rows], width
            ),
        )
    )
    assert len(result) == len(rows)
    assert_passed_through(result)
    for row in result:
        mask = masks[row.doc_id, row.text]
        assert (row.n_words, row.n_removed, row.repeats) == (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
        )
        assert words_of(row.kept_text) == [
            word
            for word, is_duplicate in zip(words_of(row.text), mask)
            if not is_duplicate
        ]


def test_handles_duplicates_excerpts_and_edge_cases(big_data_spark):
    assert_matches_brute_force(big_data_spark, make_overlapping_corpus(1), 50)


@pytest.mark.parametrize("width", [1, 11])
def test_handles_two_word_vocabulary_with_mostly_false_positive_seeds(spark, width):
    rng = random.Random(width)
    assert_matches_brute_force(
        spark, [(n, " ".join(rng.choices("ab", k=n % 60))) for n in range(120)], width
    )


def test_detects_duplicate_passage_that_diverges_from_first_document(spark):
    rng = random.Random(3)
    prefix, suffix = random_words(rng, 49), ["then"]
    rows = [
        (1, " ".join(prefix + ["and"])),
        (2, " ".join(prefix + suffix)),
        (3, " ".join(prefix + suffix)),
    ]
    result = remove_repeated_passages(make_documents(spark, rows)).collect()
    assert {row.doc_id: row.n_removed for row in result} == {1: 0, 2: 0, 3: 50}


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "Title\n\na  b\tc\nlast line ")]
    result = remove_repeated_passages(make_documents(spark, rows), 3).collect()
    assert {row.doc_id: row.kept_text for row in result} == {
        1: "a b c",
        2: "Title\n\nlast line ",
    }


def test_empty_table(spark):
    result_df = remove_repeated_passages(make_documents(spark, []))
    assert result_df.collect() == [] and "kept_text" in result_df.columns
