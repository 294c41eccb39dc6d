"""Small test corpora. All texts, names and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that operators use for their internal columns, and names that need quoting.
CLASHING_COLUMNS = [
    "id",
    "variant",
    "block",
    "key",
    "name",
    "words",
    "hash",
    "row",
    "count",
    "first",
    "node",
    "_salt",
    "a.b c",
]


def make_documents(
    spark: SparkSession, rows: list[tuple], *extra_cols: str
) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id`, `text` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string()}
        | dict.fromkeys(extra_cols, pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add `CLASHING_COLUMNS`, which an operator must pass through, and `output_cols`, which it must overwrite."""
    return docs.select(
        "*", *(lit("mine").alias(name) for name in [*CLASHING_COLUMNS, *output_cols])
    )


def assert_passed_through(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "tré",
        "su",
        "on",
        "ßa",
        "pe",
        "di",
        "Vo",
        "ra",
        "語",
        "en",
        "tha",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return words


def make_overlapping_corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate a corpus with exact duplicates, near duplicates, edit chains, shared passages and edge-case rows."""
    rng = random.Random(seed)
    word_lists = [random_words(rng, rng.randint(20, 260)) for _ in range(25)]
    passage = random_words(rng, 70)
    base_doc = random_words(rng, 150)
    for _ in range(45):
        word_lists.append(
            apply_random_edits(rng, rng.choice(word_lists), rng.randint(0, 4))
        )
    for _ in range(30):
        excerpt = passage[rng.randint(0, 12) : rng.randint(55, 70)]
        word_lists.append(
            random_words(rng, rng.randint(0, 12))
            + excerpt
            + random_words(rng, rng.randint(0, 12))
        )
        word_lists.append(apply_random_edits(rng, base_doc, rng.randint(0, 5)))
    long_doc = random_words(rng, 30_000)
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 20),
        ["la"] * 3000,
        ["la"] * 700,
        ["to", "and", "fro"] * 400,
        passage * 3,
    ]
    texts = [
        rng.choice([" ", " ", " ", "\n", " \t "]).join(words) for words in word_lists
    ]
    texts += [
        None,
        None,
        "",
        " \n\r\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "two  words ",
        "nul\0\0",
    ]
    texts += ["x" * 70_000, "x" * 90]
    texts += [
        "no\u00a0break\u2003here " * 30,
        "😀 " * 60,
        "😀 " * 55 + "end",
        " ".join(base_doc).upper(),
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    id_edge_cases = [
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (None, None),
        (2**62, rows[4][1]),
    ]
    return [*rows, rows[0], rows[30], rows[30], *id_edge_cases]
