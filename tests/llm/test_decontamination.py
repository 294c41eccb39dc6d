"""Tests for benchmark contamination detection."""

import random

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit, transform, xxhash64

from ordertide.llm.decontamination import (
    find_benchmark_leaks,
    hamming_blocks,
    simhash_windows,
)
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    random_words,
    with_clashing_columns,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    sizes = [1, 3, 9, 15, 25, 41, 63]
    words_df = spark.createDataFrame(
        [(random_words(random.Random(1), 70),)], "words array<string>"
    )
    hashes = words_df.select(transform("words", lambda word: xxhash64(word))).first()[0]

    def simhash(window):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > len(window)
        )

    result = {
        (row.at, row.size): row.simhash % 2**64
        for row in simhash_windows(words_df, sizes, 3).collect()
    }
    assert result == {
        (pos, size): simhash(hashes[pos : pos + size])
        for size in sizes
        for pos in range(0, 71 - size, 3)
    }


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_fingerprints_within_hamming_radius_share_a_block(spark, radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(500)]
    rows = [
        (
            x - 2**63,
            (x ^ sum(1 << bit for bit in rng.sample(range(64), radius))) - 2**63,
        )
        for x in values
    ]
    blocks = (hamming_blocks(col(name), lit(9), radius) for name in ("one", "other"))
    assert (
        spark.createDataFrame(rows, "one long, other long")
        .filter(arrays_overlap(*blocks))
        .count()
        == 500
    )


@pytest.mark.parametrize(
    ("lengths", "portion_words"), [((14, 23, 59, 200), 100), ((3, 7), 50_000)]
)
def test_detects_leaks_regardless_of_offset_case_and_punctuation(
    big_data_spark, lengths, portion_words
):
    rng = random.Random(2)
    items = {length: random_words(rng, length) for length in lengths}
    rows = [(-i, " ".join(random_words(rng, 300))) for i in range(1, 30)]
    expected = {}
    for item_id, item in items.items():
        rows.append((-100 - item_id, " ".join(item[: len(item) // 2])))
        for offset in range(6):
            words = (
                random_words(rng, offset)
                + [word.upper() for word in item]
                + random_words(rng, offset % 2 * 40)
            )
            expected[len(rows)] = [(item_id, 1.0, offset)]
            rows.append((len(rows), rng.choice([" ", "!! ", " | ", ",\n"]).join(words)))
    benchmark_df = make_benchmark(
        big_data_spark,
        [(item_id, " ".join(item) + ".") for item_id, item in items.items()],
    )
    result = find_benchmark_leaks(
        make_documents(big_data_spark, rows), benchmark_df, portion_words=portion_words
    ).collect()
    assert (
        len(result) == len(rows)
        and {row.doc_id: row.leaks for row in result if row.contaminated} == expected
    )


def test_edited_item_is_scored_by_weighted_shingle_similarity(spark):
    # Of 46 shingles with 19 characters each, five gain a character.
    item = [f"w{i:02}" for i in range(50)]
    rows = [(1, " ".join(item[:20] + ["four"] + item[21:])), (2, " ".join(item[::-1]))]
    leaks_df = find_benchmark_leaks(
        make_documents(spark, rows), make_benchmark(spark, [(7, " ".join(item))])
    )
    result = dict(leaks_df.select("doc_id", "leaks").collect())
    assert result == {1: [(7, pytest.approx(41 * 19 / (46 * 19 + 5 * 20)), 0)], 2: []}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = " ".join(random_words(random.Random(3), 20))
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        *[(3, f"{item} {item}")] * 2,
        (3, "clean"),
        (4, "la " * 200_000 + item),
    ]
    benchmark_df = make_benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, " ?! "),
            (4, "ha " * 50_000),
        ],
    )
    docs_df = with_clashing_columns(make_documents(spark, rows), "leaks")
    result = find_benchmark_leaks(
        docs_df, with_clashing_columns(benchmark_df)
    ).collect()
    starts = {item: 0, rows[3][1]: 0, rows[6][1]: 200_000}
    assert len(result) == len(rows)
    assert all(
        row.leaks
        == [
            (item_id, 1.0, starts[row.text])
            for item_id in (None, 1)
            if row.text in starts
        ]
        for row in result
    )
    assert_passed_through(result)


def test_detects_large_excerpt_of_very_long_item(spark):
    item = random_words(random.Random(4), 20_000)
    rows = [
        (1, " ".join(item)),
        (2, " ".join(item[9000:9600])),
        (3, " ".join(item[:40])),
    ]
    leaks_df = find_benchmark_leaks(
        make_documents(spark, rows), make_benchmark(spark, [(7, " ".join(item))])
    )
    assert dict(leaks_df.select("doc_id", "leaks.similarity").collect()) == {
        1: [1.0],
        2: [1.0],
        3: [],
    }


def test_empty_tables(spark):
    assert (
        find_benchmark_leaks(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        not find_benchmark_leaks(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        )
        .first()
        .contaminated
    )
