"""Tests for each stage of the corpus pipeline. Toxic terms are placeholder words."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from ordertide.llm.token_files import read_token_files
from ordertide.sources.scratch import materialize
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)

RESULT_COLUMNS = [
    "score",
    "rejected",
    "component_id",
    "leaks",
    "contaminated",
    "size",
    "taken",
    "epoch",
]


def write_tables(spark, folder, rows, labels, benchmark_items):
    docs_df = make_documents(spark, rows, "lang", "source").withColumn(
        "n_chars", length("text").cast("long")
    )
    with_clashing_columns(docs_df, *RESULT_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name.

    IDs below 100 are clean, 100-119 are toxic, 200-202 are exact or near duplicates of ID 1,
    300 contains a benchmark item, and the rest are edge cases.
    """
    rng = random.Random(1)
    texts, item = {
        doc_id: random_words(rng, 120) for doc_id in range(120)
    }, random_words(rng, 20)
    texts |= {doc_id: [*texts[doc_id], "grump", "snark"] for doc_id in range(100, 120)}
    texts |= {
        200: texts[1],
        201: apply_random_edits(rng, texts[1], 1),
        202: apply_random_edits(rng, texts[1], 2),
    }
    texts |= {
        300: random_words(rng, 50) + item,
        400: [],
        401: random_words(rng, 40_000),
        None: random_words(rng, 9),
    }
    rows = [
        (doc_id, " ".join(words), "en", ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, words in texts.items()
    ]
    rows += [rows[2], rows[2], (402, None, None, None)]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(10, 116)]
    folder = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, " ".join(item))]
    )
    results = {"input": (docs_df := spark.read.parquet(f"{folder}/documents.parquet"))}
    for name, stage in STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, folder))
    return {name: df.collect() for name, df in results.items()}


@pytest.mark.parametrize(
    ("before", "stage", "dropped"),
    [
        ("input", "toxicity", list(range(100, 120))),
        ("toxicity", "near_duplicates", [2, 2, 200, 201, 202]),
        ("near_duplicates", "decontamination", [300]),
    ],
)
def test_each_filter_drops_expected_rows_and_preserves_the_rest(
    outputs, before, stage, dropped
):
    assert Counter(outputs[stage]) <= Counter(outputs[before])
    assert (
        sorted(
            row.doc_id
            for row in (Counter(outputs[before]) - Counter(outputs[stage])).elements()
        )
        == dropped
    )


def test_mixing_upsamples_filtered_corpus_by_50_percent(outputs):
    n_input_words, n_mixed_words = (
        sum(len(words_of(row.text)) for row in outputs[name])
        for name in ("decontamination", "mixing")
    )
    assert n_mixed_words == pytest.approx(1.5 * n_input_words, abs=2)
    assert outputs["mixing"][0].asDict().keys() == outputs["input"][0].asDict().keys()
    assert all(
        row.n_chars == len(row.text) and row.taken == "mine"
        for row in outputs["mixing"]
    )


def test_writes_every_mixed_row_to_token_files(outputs):
    assert Counter(row.doc_id for row in outputs["token_files"]) == Counter(
        row.doc_id for row in outputs["mixing"]
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [], [], [])).collect() == []


def find_materialized_copies(spark):
    """Return the scratch directories whose Parquet schema has a `witness` column."""
    parts = Path(spark.conf.get("spark.checkpoint.dir")).rglob("rows-*/part-*.parquet")
    return {part.parent for part in parts if "witness" in pq.read_schema(part).names}


def test_run_cleans_up_intermediate_outputs_and_keeps_token_files(
    spark, tmp_path, monkeypatch
):
    copies_at_start = []

    def count_copies(spark, docs_df, folder):
        copies_at_start.append(len(find_materialized_copies(spark)))
        return docs_df.withColumn("witness", lit(True))

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [*[("count", count_copies)] * 4, STAGES[-1]]
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_token_dirs = set(scratch_dir.glob("tokens-*"))
    result = run(
        spark, write_tables(spark, tmp_path, [(7, "one two", "en", "a")], [], [])
    ).collect()
    [token_dir] = set(scratch_dir.glob("tokens-*")) - existing_token_dirs
    assert copies_at_start == [0, 1, 1, 1]
    assert find_materialized_copies(spark) == set()
    assert [(row.doc_id, row.start, row.n_tokens) for row in result] == [(7, 0, 3)]
    assert read_token_files(spark, str(token_dir), with_ids=False).collect() == result


def test_failed_run_cleans_up_intermediate_outputs_and_keeps_input(
    spark, tmp_path, monkeypatch
):
    def add_marker_column(spark, docs_df, folder):
        return docs_df.withColumn("witness", lit(True))

    def fail(spark, docs_df, folder):
        raise RuntimeError("stage failed")

    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [("mark", add_marker_column), ("fail", fail), STAGES[-1]],
    )
    folder = write_tables(spark, tmp_path, [(7, "one two", "en", "a")], [], [])
    with pytest.raises(RuntimeError, match="stage failed"):
        run(spark, folder)
    assert find_materialized_copies(spark) == set()
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 1
