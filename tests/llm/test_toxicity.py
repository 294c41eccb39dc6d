"""Tests for the toxicity classifier. Toxic terms are placeholder words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordertide.llm.text_cnn import train
from ordertide.llm.toxicity import calibrate_thresholds, fit_toxicity, mark_toxic
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    random_words,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(seed, count, endings=("", "s", "ish")):
    rng = random.Random(seed)
    texts = []
    labels = [int(i % 6 == 0) for i in range(count)]
    for label in labels:
        words = random_words(rng, rng.randint(5, 150))
        for _ in range(2 * label):
            insult = rng.choice(["grump", "SNARK", "blörf"]) + rng.choice(endings)
            words.insert(rng.randrange(len(words)), f"{insult}!")
        texts.append(" ".join(words))
    return texts, np.array(labels)


@pytest.fixture(scope="module")
def network():
    texts, labels = make_labelled_texts(1, 400)
    return train(pa.array(texts), labels)


def test_generalizes_to_held_out_texts_with_unseen_inflections(network):
    texts, labels = make_labelled_texts(2, 600, endings=("ing", "ery"))
    assert np.mean((network.score(pa.array(texts)) >= 0.7) == labels) >= 0.99


def test_wider_filters_learn_word_order():
    rng = random.Random(4)

    def make_text(label):
        bigram = ["go", "away"] if label else ["away", "go"]
        return " ".join(
            rng.choices(["a", "b", "c", "d"], k=6)
            + bigram
            + rng.choices(["a", "b", "c", "d"], k=6)
        )

    labels = np.arange(1200) % 2
    texts = pa.array([make_text(label) for label in labels])
    assert (
        np.mean(
            (train(texts[:1000], labels[:1000]).score(texts[1000:]) > 0.5)
            == labels[1000:]
        )
        >= 0.95
    )


def test_score_uses_full_text_and_is_independent_of_batch(network):
    texts = [
        "ka lo " * 100_000 + "grump snark",
        "ka lo " * 100_000,
        "grump snark",
        "",
        "mi",
    ]
    batch_scores = network.score(pa.array(texts))
    assert (batch_scores >= 0.7).tolist() == [True, False, True, False, False]
    assert batch_scores == pytest.approx(
        [network.score(pa.array([text]))[0] for text in texts], rel=1e-4
    )


def test_calibrates_threshold_per_language_with_enough_examples(spark):
    scores_by_lang = {"en": (0.25, 0.95), "fr": (0.055, 0.305), "de": (0.705, 0.905)}
    rows = [
        (lang, score, toxic)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
    ] * 3
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.9, 1), (None, 0.1, 0)],
        "lang string, score double, toxic int",
    )
    assert dict(calibrate_thresholds(scored_df, min_examples=3).collect()) == {
        "en": 0.5,
        "fr": 0.3,
        "de": 0.71,
        None: 0.3,
    }


def test_classifies_unlabelled_and_edge_case_rows(big_data_spark):
    texts, labels = make_labelled_texts(3, 600)
    rows = [
        (doc_id, text, ["en", "de", None][doc_id % 5 % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (700, None, None),
        (701, "", "xx"),
        (None, texts[6], "en"),
        (1, texts[1], "fr"),
    ]
    label_rows = [
        *enumerate(labels[:400].tolist()),
        (0, 0),
        (0, 1),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = with_clashing_columns(
        make_documents(big_data_spark, rows, "lang"), "score", "toxic"
    )
    result = mark_toxic(
        docs_df, big_data_spark.createDataFrame(label_rows, LABEL_SCHEMA)
    ).collect()
    toxic_texts = {text for text, label in zip(texts, labels) if label}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert all(row.rejected == (row.text in toxic_texts) for row in result)
    assert_passed_through(result)


def test_training_sample_is_bounded_and_deterministic(spark):
    texts, labels = make_labelled_texts(5, 200)
    docs_df = make_documents(spark, list(enumerate(texts)))
    labels_df = spark.createDataFrame(enumerate(labels.tolist()), LABEL_SCHEMA)
    model, refit_model = (
        fit_toxicity(df, labels_df, max_docs=20)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(model.embeddings, refit_model.embeddings)
    assert np.count_nonzero(
        fit_toxicity(docs_df, labels_df, max_bytes=3000).tags
    ) < np.count_nonzero(model.tags)


@pytest.mark.parametrize("rows", [[], [(1, "grump", "en"), (2, None, None)]])
def test_rejects_no_rows_when_labels_are_empty(spark, rows):
    result_df = mark_toxic(
        make_documents(spark, rows, "lang"), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert [(row.score, row.rejected) for row in result_df.collect()] == [
        (0.5, False)
    ] * len(rows)
