"""Brute-force reference implementations of the deduplication operators."""

import itertools
import math
import re
from collections.abc import Sequence
from fractions import Fraction


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def duplicate_masks(
    docs: list[tuple[int | None, Sequence]], width: int
) -> list[list[bool]]:
    """Return a mask per (id, sequence), marking elements of n-grams that also occur in a document with a lower id."""
    min_id_by_ngram = {}
    for doc_id, sequence in sorted(docs, key=lambda doc: rank(doc[0])):
        for start in range(len(sequence) - width + 1):
            min_id_by_ngram.setdefault(sequence[start : start + width], rank(doc_id))
    masks = []
    for doc_id, sequence in docs:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - width + 1):
            if min_id_by_ngram[sequence[start : start + width]] < rank(doc_id):
                mask[start : start + width] = [True] * width
        masks.append(mask)
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\x01+", bytes(mask))]


def near_duplicates(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> dict[tuple, tuple]:
    """Map each distinct (id, text) to its shingle count, the lowest id in its connected component, and its degree."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id, text or ""] = {
            b" ".join(words[start : start + width]) for start in starts
        }
    components = {key: {key} for key in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for (left, left_shingles), (right, right_shingles) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and overlap >= threshold * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        key: (
            len(shingles[key]),
            min((doc[0] for doc in components[key]), key=rank),
            degrees[key],
        )
        for key in shingles
    }


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return spans of valid emails, IPs, card numbers and phone numbers, sorted by start and then in that order."""

    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            sum(divmod(digit * (i % 2 + 1), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
