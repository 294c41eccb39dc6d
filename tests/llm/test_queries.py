"""Tests for the named corpus queries on the sample corpus, checked against brute force and held-out labels."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from ordertide.llm import queries
from tests.llm.brute_force import (
    find_base_pii_spans,
    near_duplicates,
    duplicate_masks,
    mask_to_spans,
    words_of,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture
def result_of(spark, folder, texts):
    def collect_by_doc_id(query):
        rows = query(spark, folder).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return {row.doc_id: row for row in rows}

    return collect_by_doc_id


def test_substring_dedup(result_of, texts):
    result = result_of(queries.substring_dedup)
    items = [(doc_id, tuple(words_of(text))) for doc_id, text in texts.items()]
    for (doc_id, words), mask in zip(items, duplicate_masks(items, 50)):
        deduped = " ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        ).encode()
        assert result[doc_id] == (
            doc_id,
            len(words),
            sum(mask),
            sha256(deduped).hexdigest(),
        )


def test_suffix_array_dedup(result_of, texts):
    result = result_of(queries.suffix_array_dedup)
    items = [(doc_id, text.encode()) for doc_id, text in texts.items()]
    for (doc_id, data), mask in zip(items, duplicate_masks(items, 50)):
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        assert result[doc_id] == (
            doc_id,
            len(data),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(deduped).hexdigest(),
        )


def test_jaccard_join(result_of, texts):
    result = result_of(queries.jaccard_join)
    assert {
        (doc_id, texts[doc_id]): row[1:] for doc_id, row in result.items()
    } == near_duplicates(list(texts.items()))


def test_source_mix(result_of):
    rows = result_of(queries.source_mix).values()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    sampled_totals = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in targets
    }
    assert sampled_totals == pytest.approx(targets, abs=0.5)
    assert all(row.taken <= 2 * row.size for row in rows)


def test_toxicity_f1_on_held_out_labels(result_of, folder):
    result = result_of(queries.toxicity_scores)
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    confusion = Counter(
        (row["toxic"], result[row["doc_id"]].predicted)
        for row in labels
        if result[row["doc_id"]].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.8
    )


def test_token_offsets_are_contiguous(result_of):
    rows = [row for _, row in sorted(result_of(queries.token_ids).items())]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_personal_data(result_of, texts):
    for doc_id, row in result_of(queries.personal_data).items():
        spans = find_base_pii_spans(texts[doc_id])
        serialized, kind_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (row.base_sha256, row.spans) == (
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_hash_shards(result_of, texts):
    result = result_of(queries.hash_shards)
    assert all(
        len(texts[doc_id].encode())
        == row.n_bytes
        <= row.shard_bytes
        <= queries.SHARD_BYTES
        for doc_id, row in result.items()
    )


def test_benchmark_leaks(result_of, texts, folder):
    items = [
        text.casefold()
        for text in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    ]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.casefold() for item in items)
    }
    result = result_of(queries.benchmark_leaks)
    assert (
        {doc_id for doc_id, row in result.items() if row.contaminated}
        == expected_ids
        != set()
    )
