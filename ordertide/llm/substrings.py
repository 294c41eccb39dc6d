"""Word-level passage deduplication across documents, using seed-and-extend matching.

1. Winnowing assigns an anchor to every window of `min_words` words. Identical windows get identical anchors.
2. Each anchor is joined only to its leader (its first occurrence in the corpus), never to all its occurrences.
3. The leader's words around these seeds are joined to the later document, where each seed is extended in both
   directions. Maximal matches that reach the threshold are duplicates.
4. Documents can match each other where they diverge from their leader. Windows not fully covered by an extension are
   therefore compared with each other, which makes the result exact up to collisions of 64-bit word hashes.

Cost scales with the number of anchors and the amount of duplicate text, however many documents share a passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    floor,
    struct,
    substring,
)

from ordertide.llm.arrays import (
    distinct,
    binary_search,
    merge_spans,
    parent_indices,
    concat_ranges,
    scramble,
    window_hashes,
    winnow,
)
from ordertide.llm.corpus import (
    DOC_KEY,
    annotate,
    select_keyed_texts,
    stored,
    expand_struct,
    text_or_empty,
)
from ordertide.llm.texts import (
    WordSpans,
    iter_row_slices,
    rebatch_by_size,
    remove_byte_spans,
    elements,
    to_numpy_columns,
    span_lists,
)
from ordertide.sources.scratch import materialize

# Seeds aligned with the same leader share one passage if they fall in the same block of this many words.
_PASSAGE_WORDS = 4096
_ANCHOR_SCHEMA = "anchor long, id long, variant long, at long, first long, last long, first_byte long, end_byte long"
_MATCH_SCHEMA = (
    "id long, variant long, first long, last long, hash long, second_hash long"
)
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<begin: long, end: long>>, kept_text string"
_PASSAGE_KEY = ["leader_id", "leader_variant", "first_byte", "end_byte"]


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Adds `n_words`, `n_removed`, `repeats` (the
    maximal removed spans, as end-exclusive word positions) and `kept_text`, the text without those spans and their
    trailing whitespace. Nothing is removed from null, empty or short texts. Duplicates within a document or between
    rows with the same id are ignored, and rows with a null id are ordered last.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    annotated = annotate(
        docs,
        _find_repeated_windows(select_keyed_texts(docs), min_words),
        lambda document: {"repeats": document["windows"]},
    )
    result_struct = _remove_windows(text_or_empty(), col("repeats"), min_words)
    return expand_struct(
        annotated, result_struct, ["n_words", "n_removed", "repeats", "kept_text"]
    )


@stored
def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the start position ranges (`first`, `last`) of duplicate `windows` for each document that has any."""
    anchors = materialize(
        texts.mapInArrow(partial(_extract_anchors, width=width), _ANCHOR_SCHEMA)
    )
    alignments = _with_leader_passages(materialize(_build_alignments(anchors)), texts)
    passage = struct(
        "at",
        "seeds",
        "passage",
        (col("leader_id") < col("id")).cast("int").alias("is_earlier"),
    )
    passages = alignments.groupBy(DOC_KEY).agg(collect_list(passage).alias("passages"))
    matches = materialize(
        texts.join(passages, DOC_KEY).mapInArrow(
            partial(_extend_seeds, width=width), _MATCH_SCHEMA
        )
    )

    hash_cols = ["hash", "second_hash"]
    unmatched = matches.filter(col("hash").isNotNull())
    id_ranges = unmatched.groupBy(hash_cols).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    shared_hashes = materialize(id_ranges.filter("first_id < last_id").drop("last_id"))
    later_occurrences = (
        unmatched.join(shared_hashes, hash_cols)
        .filter("id > first_id")
        .select(matches.columns)
    )
    duplicates = matches.filter(col("hash").isNull()).union(later_occurrences)
    return duplicates.groupBy(DOC_KEY).agg(
        collect_set(struct("first", "last")).alias("windows")
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's position, the first and last window that selected it, and the byte range of those windows."""
    ngram_size = max(1, width // 3)
    for batch in rebatch_by_size(batches):
        words = WordSpans(batch["text"])
        ngram_hashes = window_hashes(words.hashes(), ngram_size)
        text_idx, anchor_pos, first, last = winnow(
            ngram_hashes, words.bounds, width, ngram_size
        )
        # Deduplicate anchors with the same context within a text; `_remove_windows` recovers the other occurrences.
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(window_hashes(ngram_hashes, width, ngram_size))
        )
        unique_idx = np.sort(
            np.unique(
                prefix_sums[last + 1] - prefix_sums[first] + scramble(text_idx),
                return_index=True,
            )[1]
        )
        text_idx = text_idx[unique_idx]
        anchor_pos = anchor_pos[unique_idx]
        first = first[unique_idx]
        last = last[unique_idx]
        word_offset = words.bounds[text_idx]
        byte_offset = words.bytes.bounds[text_idx]
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_pos].view(np.int64),
                "id": batch["id"].take(text_idx),
                "variant": batch["variant"].take(text_idx),
                "at": anchor_pos - word_offset,
                "first": first - word_offset,
                "last": last - word_offset,
                "first_byte": words.begin[first] - byte_offset,
                "end_byte": words.end[last + width - 1] - byte_offset,
            }
        )


def _build_alignments(anchors: DataFrame) -> DataFrame:
    """Group the `seeds` that align a document with one leader passage, which starts at word `at` of the document."""
    occurrence = struct("id", "variant", "at", "first", "first_byte", "end_byte")
    leaders = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("leader"), F.max("id").alias("last_id")
    )
    # Both sides of the join are materialized so Spark can split the skewed partitions of a very common passage.
    leaders = materialize(leaders.filter("leader.id < last_id").drop("last_id"))
    return (
        anchors.join(leaders, "anchor")
        .filter(occurrence != col("leader"))
        .groupBy(
            *DOC_KEY,
            col("leader.id").alias("leader_id"),
            col("leader.variant").alias("leader_variant"),
            (col("at") - col("leader.at")).alias("shift"),
            floor(col("at") / _PASSAGE_WORDS).alias("stretch"),
        )
        .agg(
            collect_set(struct("at", "first", "last")).alias("seeds"),
            F.min(col("leader.first") - col("leader.at") + col("at")).alias("at"),
            F.min("leader.first_byte").alias("first_byte"),
            F.max("leader.end_byte").alias("end_byte"),
        )
    )


def _with_leader_passages(alignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the leader's `passage` to each alignment, extracting each distinct passage only once."""
    leaders = texts.toDF("leader_id", "leader_variant", "text")
    passage_bytes = substring(
        col("text").cast("binary"),
        col("first_byte") + 1,
        col("end_byte") - col("first_byte"),
    )
    passage_sources = (
        alignments.select(_PASSAGE_KEY)
        .distinct()
        .join(leaders, ["leader_id", "leader_variant"])
    )
    return alignments.join(
        materialize(
            passage_sources.groupBy(_PASSAGE_KEY).agg(
                F.first(passage_bytes).alias("passage")
            )
        ),
        _PASSAGE_KEY,
    )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the window ranges that match an earlier leader, then the unmatched windows with their hashes."""
    for batch in rebatch_by_size(batches):
        words = WordSpans(batch["text"])
        hashes = words.hashes()
        text_of_passage, passages = elements(batch["passages"])
        passage_of_seed, seeds = elements(passages.field("seeds"))
        text_of_seed = text_of_passage[passage_of_seed]
        seed_pos, first, last = to_numpy_columns(seeds, "at", "first", "last")
        begin, end = _maximal_matches(
            words, hashes, text_of_passage, passages, passage_of_seed, seed_pos
        )

        is_duplicate = (end - begin >= width) & (
            passages.field("is_earlier").to_numpy()[passage_of_seed] == 1
        )
        text_idx, start, stop = merge_spans(
            text_of_seed[is_duplicate],
            begin[is_duplicate],
            end[is_duplicate] - width + 1,
        )
        null_hashes = pa.nulls(len(text_idx), pa.int64())
        yield _match_rows(batch, text_idx, start, stop - 1, null_hashes, null_hashes)

        seed_idx = parent_indices(last - first + 1)
        window_start = concat_ranges(first, last - first + 1)
        is_unmatched = (window_start < begin[seed_idx]) | (
            window_start + width > end[seed_idx]
        )
        text_idx = text_of_seed[seed_idx[is_unmatched]]
        window_start = window_start[is_unmatched]
        positions = words.bounds[text_idx] + window_start
        digests = (
            window_hashes(values, width)[positions].view(np.int64)
            for values in (hashes, scramble(hashes))
        )
        yield _match_rows(batch, text_idx, window_start, window_start, *digests)


def _maximal_matches(
    words: WordSpans,
    hashes: np.ndarray,
    text_of_passage: np.ndarray,
    passages: pa.StructArray,
    passage_of_seed: np.ndarray,
    seed_pos: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each seed in both directions and return the bounds of its match with the leader's passage."""
    leader_words = WordSpans(passages.field("passage"))
    passage_offsets = passages.field("at").to_numpy()
    text_idx = text_of_passage[parent_indices(leader_words.counts)]
    aligned_pos = concat_ranges(passage_offsets, leader_words.counts)
    is_match = (
        hashes.take(words.bounds[text_idx] + aligned_pos, mode="clip")
        == leader_words.hashes()
    )
    is_match &= (aligned_pos >= 0) & (aligned_pos < words.counts[text_idx])
    mismatches = np.concatenate([[-1], np.flatnonzero(~is_match), [len(is_match)]])

    passage_begin = leader_words.bounds[passage_of_seed]
    passage_end = leader_words.bounds[passage_of_seed + 1]
    shift = passage_begin - passage_offsets[passage_of_seed]
    next_mismatch = np.searchsorted(mismatches, shift + seed_pos)
    begin = np.maximum(mismatches[next_mismatch - 1] + 1, passage_begin)
    end = np.minimum(mismatches[next_mismatch], passage_end)
    return begin - shift, end - shift


def _match_rows(
    batch: pa.RecordBatch, text_idx: np.ndarray, *columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    names = [*DOC_KEY, "first", "last", "hash", "second_hash"]
    return pa.record_batch(
        [batch["id"].take(text_idx), batch["variant"].take(text_idx), *columns],
        names=names,
    )


def _remove_windows(text: Column, windows: Column, width: int) -> Column:
    @arrow_udf(_RESULT_SCHEMA)
    def remove_windows_udf(texts: pa.Array, windows_per_text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows_arrow(texts[rows], windows_per_text[rows], width)
                for rows in iter_row_slices(texts)
            ]
        )

    return remove_windows_udf(text, windows)


def _remove_windows_arrow(
    texts: pa.Array, windows: pa.ListArray, width: int
) -> pa.StructArray:
    """Remove the given windows and any identical windows in the same text."""
    words = WordSpans(texts)
    text_of_range, window_ranges = elements(windows)
    first, last = to_numpy_columns(window_ranges, "first", "last")
    affected_texts = distinct(text_of_range)
    n_windows = words.counts[affected_texts] - width + 1
    text_idx = affected_texts[parent_indices(n_windows)]
    start = concat_ranges(np.zeros_like(n_windows), n_windows)
    window_keys = window_hashes(words.hashes(), width) + np.repeat(
        scramble(np.arange(len(texts))), words.counts
    )
    duplicate_keys = distinct(
        window_keys[
            concat_ranges(words.bounds[text_of_range] + first, last - first + 1)
        ]
    )
    is_duplicate, _ = binary_search(
        duplicate_keys, window_keys[words.bounds[text_idx] + start]
    )

    text_idx, begin, end = merge_spans(
        text_idx[is_duplicate], start[is_duplicate], start[is_duplicate] + width
    )
    next_word_begin = np.append(words.begin, len(words.bytes.data))[
        words.bounds[text_idx] + end
    ]
    end_byte = np.minimum(next_word_begin, words.bytes.bounds[text_idx + 1])
    columns = {
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, end - begin, len(texts)).astype(np.int64),
        "repeats": span_lists(text_idx, begin, end, len(texts)),
        "kept_text": remove_byte_spans(
            words.bytes, words.begin[words.bounds[text_idx] + begin], end_byte
        ).view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()
