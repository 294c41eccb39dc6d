"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import pytest

from ordertide.llm.mixing import plan_mix, apply_mix_plan, round_robin_weights
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    with_clashing_columns,
)


def make_corpus(**words_per_source):
    """Build ten-word documents for each source. The name `none` maps to a null source."""
    sources = [
        None if name == "none" else name
        for name, n_words in words_per_source.items()
        for _ in range(n_words // 10)
    ]
    return [
        (doc_id, " ".join(f"w{doc_id}.{pos}" for pos in range(10)), source)
        for doc_id, source in enumerate(sources)
    ]


def sampled_totals_per_source(plan_rows):
    totals = Counter()
    for row in plan_rows:
        totals[row.source] += row.taken
    return dict(totals)


def test_redistributes_excess_budget_from_capped_sources(big_data_spark):
    # Of the 3,000-word budget, B is capped at 200, then the null source at 600. The remaining 2,200 are split 2:1.
    docs_df = with_clashing_columns(
        make_documents(
            big_data_spark, make_corpus(a=1000, é=600, none=300, B=100), "source"
        ),
        "size",
        "taken",
    )
    plan_rows = plan_mix(
        docs_df, round_robin_weights(5, 2, 1), scale=1.5, max_epochs=2
    ).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        {"B": 200, "a": 4400 / 3, "é": 2200 / 3, None: 600}
    )
    assert sampled_totals_per_source(plan_rows) == {
        "B": 200,
        "a": 1467,
        "é": 733,
        None: 600,
    }
    assert Counter(row.taken for row in plan_rows if row.source == "a") == {
        20: 46,
        17: 1,
        10: 53,
    }
    assert_passed_through(plan_rows)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, big_data_spark):
    rows = make_corpus(a=2000)

    def sample_doc_ids(session, seed):
        docs_df = make_documents(session, random.sample(rows, len(rows)), "source")
        return {
            row.doc_id
            for row in plan_mix(docs_df, {"a": 1}, scale=0.5, seed=seed)
            .filter("taken > 0")
            .collect()
        }

    baseline_ids = sample_doc_ids(spark, 0)
    assert baseline_ids == sample_doc_ids(big_data_spark, 0) != sample_doc_ids(spark, 1)
    assert (
        len(baseline_ids) == 100
        and 30 < sum(doc_id < 100 for doc_id in baseline_ids) < 70
    )


def test_mix_matches_word_budget_exactly(spark):
    rows = make_corpus(a=100, none=100, unlisted=50)
    mix = apply_mix_plan(
        plan_mix(
            make_documents(spark, rows, "source"), {"a": 3, None: 1}, total_words=332
        )
    ).collect()
    assert Counter(row.source for row in mix for _ in words_of(row.text)) == {
        "a": 249,
        None: 83,
    }
    assert Counter(row.epoch for row in mix if row.source == "a") == {
        0: 10,
        1: 10,
        2: 5,
    }
    assert all(rows[row.doc_id][1].startswith(row.text) for row in mix)


def test_budget_above_total_capacity_is_capped_at_max_epochs(spark):
    plan_df = plan_mix(
        make_documents(spark, make_corpus(a=30, b=10), "source"),
        {"a": 1, "b": 9},
        scale=9,
        max_epochs=2.5,
    )
    assert sampled_totals_per_source(plan_df.collect()) == {"a": 75, "b": 25}


def test_handles_edge_case_rows(spark):
    long_text = "\tx\u00a0y " * 100_000
    rows = [
        (1, None, "empty"),
        (2, " \n", "empty"),
        (None, long_text, "long"),
        *[(3, "a b c d", "same")] * 3,
    ]
    plan_df = plan_mix(
        make_documents(spark, rows, "source"),
        {"empty": 5, "long": 150_001, "same": 19},
        total_words=150_020,
    )
    assert {(row.source, row.size, row.taken) for row in plan_df.collect()} == {
        ("empty", 0, 0),
        ("long", 100_000, 150_001),
        ("same", 4, 6),
    }
    lengths = sorted(
        len(words_of(row.text)) for row in apply_mix_plan(plan_df).collect()
    )
    assert lengths == [2, 2, 2, 4, 4, 4, 50_001, 100_000]


def test_empty_table(spark):
    assert (
        apply_mix_plan(plan_mix(make_documents(spark, [], "source"), {})).collect()
        == []
    )
