"""Finding benchmark items inside documents, with SimHash and built-in functions alone.

1. Windows about as long as the items are fingerprinted by SimHash (Charikar, 2002): each bit is the majority vote of
   the window's word hashes. Window lengths are rounded down to a short ladder. Items are fingerprinted at every offset,
   so documents need it only at every few words and still meet each quotation in step.
2. Fingerprints are cut into `radius + 1` blocks. Two that differ in at most `radius` bits agree on a whole block, so
   an equality join on blocks finds every such pair (Manku, Jain and Das Sarma, 2007).
3. Each hit says where in the document the item would begin. The words there are compared with the whole item by the
   exact weighted Jaccard similarity of their shingles.

The corpus is scanned and never shuffled. The benchmark is broadcast in portions of bounded size, one scan for each.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
)

from ordertide.llm.corpus import (
    DOC_KEY,
    annotate,
    select_keyed_texts,
    stored,
    text_or_empty,
)
from ordertide.operators.ordered import running
from ordertide.sources.scratch import materialize

# Odd, so that no vote is tied.
_WINDOW_SIZES = (1, 3, 5, 9, 15, 25, 41, 63)
_MAX_STRIDE = 4
_MAX_ITEM_WORDS = 256
# An item is sure to be examined wherever this share of its words appears in a row.
_INTACT_FRACTION = 0.85


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 3,
    shingle_words: int = 5,
    min_similarity: float = 0.75,
    portion_words: int = 50_000,
) -> DataFrame:
    """Mark the documents that quote an item (`item_id`, `text`) of the benchmark.

    Words are runs of letters and digits in upper case, so case, spacing and punctuation hide nothing. A shingle weighs
    as much as it has characters, which discounts runs of short, common words; a text with fewer words than a shingle is
    one shingle. Adds `contaminated` and `leaks`: for each item with a passage of at least `min_similarity`, its
    `item_id`, and the `similarity` and `first_word` of its best passage, the first of those that tie. An item of
    over 256 words is searched in even parts, and quoting any one of them counts.

    Documents and items without words, null ones included, match nothing, and an empty benchmark marks nothing. Repeated
    items are reported once, and ids may be null on either side. About `portion_words` words of the benchmark are
    searched per scan of the corpus.
    """
    if not 0 <= radius < 16 or shingle_words < 1 or portion_words < 1:
        raise ValueError(
            "radius must be 0 to 15, and shingle_words and portion_words at least 1"
        )
    found = _find_leaks(
        select_keyed_texts(docs),
        benchmark,
        radius,
        shingle_words,
        min_similarity,
        portion_words,
    )

    def results(document: Column) -> dict[str, Column]:
        return {
            "contaminated": document.isNotNull(),
            "leaks": coalesce(document["leaks"], array()),
        }

    return annotate(docs, found, results)


def simhash_windows(texts: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Repeat each row for the windows of its `words`, adding the word `at` which one starts, its `size` and `simhash`.

    The 64 vote counts are held bit-sliced: column `count<k>` has bit k of all of them, so a pair of words is added
    with a few logical operations. Each longer window carries on from the counts of the shorter.
    """
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    starts = sequence(
        lit(0), greatest(F.size("hashes") - min(sizes), lit(0)), lit(stride)
    )
    rows = hashed.withColumn("at", explode(starts)).withColumn(
        "count0", expr(_word_hash(0))
    )
    for size in range(1, max(sizes) + 1, 2):
        if size > 1:
            rows = rows.withColumns(_add_pair_to_counts(size))
        if size in sizes:
            rows = rows.withColumn(f"simhash{size}", expr(_majority_bits_expr(size)))
    windows = rows.select(
        "*",
        posexplode(array(*(f"simhash{size}" for size in sizes))).alias(
            "rung", "simhash"
        ),
    )
    whole = windows.withColumn("size", lit(list(sizes))[col("rung")]).filter(
        "at + size <= size(hashes)"
    )
    return whole.select(*texts.columns, "at", "size", "simhash")


def hamming_blocks(simhash: Column, size: Column, radius: int) -> Column:
    """Join keys of which two windows of one size share at least one if they are within `radius` bits of each other."""
    bits = math.ceil(64 / (radius + 1)) if radius else 48
    offsets = [64 * block // (radius + 1) for block in range(radius + 2)]
    keys = []
    for block in range(radius + 1):
        mask = 2 ** min(offsets[block + 1] - offsets[block], bits) - 1
        label = shiftleft((size * (radius + 1) + block).cast("long"), bits)
        keys.append(
            shiftrightunsigned(simhash, offsets[block])
            .bitwiseAND(mask)
            .bitwiseOR(label)
        )
    return array(*keys)


@stored
def _find_leaks(
    texts: DataFrame,
    benchmark: DataFrame,
    radius: int,
    shingle_words: int,
    min_similarity: float,
    portion_words: int,
) -> DataFrame:
    items = _batch_benchmark_items(benchmark, portion_words)
    lengths = items.groupBy("portion").agg(
        F.min("n_words").alias("shortest"), F.max("n_words").alias("longest")
    )
    portions = lengths.collect()
    shortest = math.ceil(
        _INTACT_FRACTION * min((portion.shortest for portion in portions), default=1)
    )
    longest = math.ceil(
        _INTACT_FRACTION * max((portion.longest for portion in portions), default=1)
    )
    stride = min(max(shortest // 3, 1), _MAX_STRIDE)
    least, most = (
        max(size for size in _WINDOW_SIZES if size + stride - 1 <= run)
        for run in (shortest, longest)
    )
    sizes = [size for size in _WINDOW_SIZES if least <= size <= most]

    windows = simhash_windows(
        texts.select(*DOC_KEY, _words().alias("words")), sizes, stride
    )
    windows = windows.withColumn(
        "block", explode(hamming_blocks(col("simhash"), col("size"), radius))
    )
    verified = []
    for number in [portion.portion for portion in portions] or [0]:
        portion = items.filter(col("portion") == number)
        passages = _candidate_passages(windows, portion, sizes, radius)
        scored = _with_similarity(
            passages.join(broadcast(portion), "item"), shingle_words
        )
        verified.append(
            materialize(scored.select(*DOC_KEY, "item_id", "similarity", "first_word"))
        )
    leaks = (
        reduce(DataFrame.union, verified)
        .filter(col("similarity") >= min_similarity)
        .groupBy(*DOC_KEY, "item_id")
        .agg(
            F.max(struct("similarity", (-col("first_word")).alias("earliness"))).alias(
                "best"
            )
        )
        .withColumn("first_word", -col("best.earliness"))
        .select(
            *DOC_KEY, struct("item_id", "best.similarity", "first_word").alias("leak")
        )
    )
    return leaks.groupBy(DOC_KEY).agg(sort_array(collect_list("leak")).alias("leaks"))


def _words() -> Column:
    return regexp_extract_all(upper(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def _batch_benchmark_items(benchmark: DataFrame, portion_words: int) -> DataFrame:
    """The items that have words, long ones in even parts, each with a unique number, `item`, and its `portion`."""
    whole = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    n_parts = ceil(F.size("words") / _MAX_ITEM_WORDS)
    begin, end = (
        floor((col("part") + edge) * F.size("words") / n_parts) for edge in (0, 1)
    )
    items = (
        whole.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
        .select(
            "item_id",
            F.slice("words", begin + 1, end - begin).alias("words"),
            (end - begin).alias("n_words"),
        )
        .distinct()
    )
    summed = running(items, [], ["item_id", "words"], sums={"item": col("n_words")})
    return materialize(
        summed.withColumn("portion", expr(f"(item - n_words) div {portion_words}"))
    )


def _candidate_passages(
    windows: DataFrame, items: DataFrame, sizes: Sequence[int], radius: int
) -> DataFrame:
    """The words of a document that face an item, wherever two of their windows are within `radius` bits."""
    # An item that repeats itself needs each fingerprint only where it first occurs.
    fingerprints = simhash_windows(items, sizes, 1).groupBy(
        "item", "n_words", "size", "simhash"
    )
    index = fingerprints.agg(F.min("at").alias("item_at")).select(
        explode(hamming_blocks(col("simhash"), col("size"), radius)).alias("block"),
        col("simhash").alias("item_simhash"),
        "item_at",
        "item",
        "n_words",
    )
    begin = col("at") - col("item_at")
    first_word = greatest(begin, lit(0))
    passage = F.slice("words", first_word + 1, begin + col("n_words") - first_word)
    return (
        windows.join(broadcast(index), "block")
        .filter(bit_count(col("simhash").bitwiseXOR(col("item_simhash"))) <= radius)
        .select(
            *DOC_KEY,
            "item",
            first_word.alias("first_word"),
            array_join(passage, " ").alias("passage"),
        )
        .distinct()
    )


def _with_similarity(pairs: DataFrame, shingle_words: int) -> DataFrame:
    def shingles(words: str) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - shingle_words + 1, lit(1)))
        return transform(
            starts, lambda at: array_join(F.slice(words, at, shingle_words), " ")
        )

    def weight(some: Column) -> Column:
        return aggregate(some, lit(0.0), lambda total, shingle: total + length(shingle))

    split = pairs.withColumn("passage", F.split("passage", " "))
    sets = split.withColumns(
        {"found": shingles("passage"), "wanted": shingles("words")}
    )
    common = array_intersect("found", "wanted")
    either = array_union("found", "wanted")
    return sets.withColumn("similarity", weight(common) / weight(either))


def _word_hash(offset: int) -> str:
    return f"coalesce(get(hashes, at + {offset}), 0L)"


def _add_pair_to_counts(size: int) -> dict[str, Column]:
    """The counts over `size` words from those over two fewer: a full adder, and its carry rippling upwards."""
    one = _word_hash(size - 2)
    other = _word_hash(size - 1)
    counts = [f"count0 ^ {one} ^ {other}"]
    carry = f"(({one} & {other}) | (count0 & ({one} ^ {other})))"
    for bit in range(1, size.bit_length()):
        is_new = bit == (size - 2).bit_length()
        counts.append(carry if is_new else f"count{bit} ^ {carry}")
        carry = f"(count{bit} & {carry})"
    return {f"count{bit}": expr(count) for bit, count in enumerate(counts)}


def _majority_bits_expr(size: int) -> str:
    """The bits whose count exceeds half of `size`, by comparing from the lowest bit up."""
    exceeds = "0L"
    for bit in range(size.bit_length()):
        exceeds = f"(count{bit} {'&' if (size // 2) >> bit & 1 else '|'} {exceeds})"
    return exceeds
