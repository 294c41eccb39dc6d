"""Tests for PII detection. All names, addresses and numbers here are fictitious."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordertide.llm.pii import estimate_reliabilities, find_personal_data, redact
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    with_clashing_columns,
)

FRAGMENTS = [
    "a",
    "Zz",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "😀",
    "\n",
    "1",
    "25",
    "256",
    "007",
    "x@y.org",
    "10.0.0.1",
]
FRAGMENTS += ["4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-0199", "555"]
REDACTION_CASES = {
    "Write to ana@example.org, 😀 or 10.0.0.1.": "Write to [email], 😀 or [ip].",
    "Call +1 (555) 555-0199 or phone 212-555-0142.": "Call [phone] or phone [local_phone].",
    "Dear Maria Quispe, ask Dr. Xiomara Olabe.": "Dear [name], ask Dr. [name].",
    "SSN: 123-45-6789, born 1990-04-01": "SSN: [national_id], born [birth_date]",
    "IBAN GB82 WEST 1234 5698 7654 32, at 12 Maple Street": "IBAN [iban], at [address]",
    "Apache License, released 2004-01-15, order no. 123-45-6789": None,
    "The The Great Wall has 000-12-3456 and 4111111111111112 in 999.1.1.1": None,
}


def test_base_spans_match_reference_regexes(big_data_spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))))
        for doc_id in range(1500)
    ]
    rows += [
        *rows[:1] * 2,
        (1, rows[2][1]),
        (None, "x@y.org"),
        (2000, None),
        (2001, ""),
        (2002, "a@b.c+d@e.f_g@h.i"),
    ]
    result = find_personal_data(
        with_clashing_columns(make_documents(big_data_spark, rows), "spans", "email")
    ).collect()
    assert len(result) == len(rows)
    assert_passed_through(result)
    for row in result:
        assert [span[:3] for span in row.spans if span.is_base] == find_base_pii_spans(
            row.text
        ), row.text


def test_long_repetitive_input_avoids_quadratic_time_and_stack_overflow(spark):
    n_repeats = 300_000
    runs = [
        "7" * n_repeats,
        "1 " * n_repeats,
        "a" * n_repeats,
        "1.1.1." + "9" * n_repeats,
        "+1" + "(" * n_repeats,
        "Aa " * 20_000,
    ]
    rows = [(doc_id, run + "; x@y.org") for doc_id, run in enumerate(runs)]
    rows += [(10, "a@" + "b." * 100_000), (11, "x@y.org " * 20_000)]
    result = {
        row.doc_id: row.spans
        for row in find_personal_data(make_documents(spark, rows)).collect()
    }
    for doc_id, run in enumerate(runs):
        assert [span[:3] for span in result[doc_id]] == [
            ("email", len(run) + 2, len(run) + 9)
        ]
    assert (result[10][0].end, len(result[11]), result[11][-1].end) == (
        200_001,
        20_000,
        159_999,
    )


def test_redacts_classified_pii_and_preserves_other_text(spark):
    background = [(100 + i, f"Les Rech{'a' * i} est là") for i in range(200)]
    pii_df = find_personal_data(
        make_documents(spark, [*enumerate(REDACTION_CASES), *background])
    )
    redacted = dict(pii_df.select("text", redact(col("text"), col("spans"))).collect())
    assert redacted == {text: REDACTION_CASES.get(text) or text for text in redacted}


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    expected = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        labels
        * np.where(rng.random((20_000, 4)) < expected, 1, -1)
        * (rng.random((20_000, 4)) < 0.6)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(expected, abs=0.02)


def test_empty_table(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
