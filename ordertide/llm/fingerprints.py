"""Document fingerprints based on a homomorphic multiset hash, updatable without rereading the document.

Each paragraph (non-empty line) is hashed to a vector of 64 integers, and a text's fingerprint is the sum of those
vectors modulo 2^32 (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). Texts with the same
paragraphs, in any order, have the same fingerprint, and inserting or deleting a paragraph adds or subtracts its vector.
The paragraph hash is fast but not cryptographic: it resists accidental collisions, not deliberate ones.

Everything here is a column expression, so it needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordertide.llm.corpus import text_or_empty

LANES = 64
_MODULUS = 2**32
_HEX_DIGITS_PER_LANE = 8
# Limit paragraph vector components to 16 bits, so sums for realistic documents don't overflow and lose their direction.
_PARAGRAPH_BITS = 16


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column that depends only on each row's text."""
    return docs.withColumn("fingerprint", fingerprint(text_or_empty()))


def fingerprint(text: Column) -> Column:
    """Return the multiset hash of a text's paragraphs as 512 hex digits. Null and empty texts hash to all zeros."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    # Two independent paragraph hashes each seed half of the lanes, giving an effective hash width of 128 bits.
    halves = (
        _let(transform(paragraphs, _seeded_hash(seed)), _lane_sums) for seed in (1, 2)
    )
    return _to_hex(concat(*halves))


def insert_paragraphs(doc_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the document's fingerprint after inserting `paragraphs`."""
    return _to_hex(
        zip_with(
            _decode_lanes(doc_fingerprint),
            _decode_lanes(fingerprint(paragraphs)),
            lambda lane, delta: lane + delta,
        )
    )


def delete_paragraphs(doc_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the document's fingerprint after deleting `paragraphs`."""
    return _to_hex(
        zip_with(
            _decode_lanes(doc_fingerprint),
            _decode_lanes(fingerprint(paragraphs)),
            lambda lane, delta: lane - delta,
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs two texts share (0 to 1) from their fingerprints alone.

    The lane sums are random projections of the paragraph counts, so 2ab / (a^2 + b^2) estimates their Dice coefficient
    with a standard error of at most 1/8. Returns exactly 1 for equal fingerprints, and null if either is null.
    """

    def accumulate_lane(acc: Column, pair: Column) -> Column:
        a = pair["mine"].cast("double")
        b = pair["theirs"].cast("double")
        return array(acc[0] + 2 * a * b, acc[1] + a * a + b * b)

    def compute_dice(acc: Column) -> Column:
        return when(acc[1] == 0, 1.0).otherwise(
            least(greatest(acc[0] / acc[1], lit(0.0)), lit(1.0))
        )

    pairs = arrays_zip(
        _decode_lanes(left).alias("mine"), _decode_lanes(right).alias("theirs")
    )
    return aggregate(
        pairs, lit([0.0, 0.0]).cast("array<double>"), accumulate_lane, compute_dice
    )


def _seeded_hash(seed: int) -> Callable[[Column], Column]:
    return lambda paragraph: xxhash64(lit(seed), paragraph)


def _lane_sums(hashes: Column) -> Column:
    def sum_lane(lane: Column) -> Column:
        def add_paragraph(acc: Column, paragraph_hash: Column) -> Column:
            return acc + shiftright(
                xxhash64(paragraph_hash, lane), 64 - _PARAGRAPH_BITS
            )

        return aggregate(hashes, lit(0).cast("long"), add_paragraph)

    return transform(sequence(lit(1), lit(LANES // 2)), sum_lane)


def _to_hex(lanes: Column) -> Column:
    return lower(
        array_join(
            transform(
                lanes,
                lambda lane: lpad(
                    F.hex(pmod(lane, _MODULUS)), _HEX_DIGITS_PER_LANE, "0"
                ),
            ),
            "",
        )
    )


def _decode_lanes(hex_fingerprint: Column) -> Column:
    """Decode a hex fingerprint into its signed lane sums."""
    hex_lanes = regexp_extract_all(
        hex_fingerprint, lit(f".{{{_HEX_DIGITS_PER_LANE}}}"), 0
    )
    return transform(
        hex_lanes,
        lambda hex_lane: shiftright(
            shiftleft(conv(hex_lane, 16, 10).cast("long"), 32), 32
        ),
    )


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once even if `fn` references it inside a loop."""
    return transform(array(value), fn)[0]
