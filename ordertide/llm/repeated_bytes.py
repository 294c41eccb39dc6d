"""Byte-level exact substring deduplication across documents, using suffix arrays.

Comparing all pairs of shards would be quadratic, so the text is partitioned by content:

1. Winnowing assigns an anchor to every window of `min_bytes` bytes. A window whose anchor occurs in no other document
   cannot be a duplicate. The remaining text is split into segments and grouped by the partition key (`home`) of their
   anchors, which co-locates identical windows.
2. A suffix array and a longest common prefix (LCP) array are built per shard to find the duplicates within it.
3. A partition key too large for one shard is salted across several. Their remaining sorted suffixes are merged across
   those shards by binary search, with one hash bucket of windows per task.

Hashes are only used for partitioning. Every match is based on comparing the actual bytes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from ordertide.llm.arrays import (
    distinct,
    merge_spans,
    parent_indices,
    concat_ranges,
    find_run_bounds,
    scramble,
    window_hashes,
    winnow,
)
from ordertide.llm.census import (
    SharedFingerprints,
    pack_messages,
    map_groups,
    map_with_fingerprint_counts,
    unpack_messages,
)
from ordertide.llm.corpus import (
    DOC_KEY,
    annotate,
    select_keyed_texts,
    stored,
    expand_struct,
    text_or_empty,
)
from ordertide.llm.suffix_array import compute_lcp_array, merge_order, sort_suffixes
from ordertide.llm.texts import (
    TextBytes,
    iter_row_slices,
    rebatch_by_size,
    remove_byte_spans,
    elements,
    to_numpy_columns,
    split_by_bounds,
    span_lists,
)
from ordertide.operators.joins import lookup
from ordertide.sources.scratch import materialize

# Content-defined chunking: about one anchor in this many starts a segment, so copies of a long text split identically.
_ANCHORS_PER_SEGMENT = 128
_MAX_SEGMENT_BYTES = 2**16
# Similar segments share a salt (`strand`), and therefore a shard, in groups of about this many documents.
_COPIES_PER_SALT = 256
_SCAN_BYTES = 2**16
_SEGMENT_SCHEMA = (
    "id long, variant long, begin long, home long, strand long, text binary"
)
_SPAN_SCHEMA = "id long, variant long, begin long, end long"
_SHARD_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, receiver int, sender int, records binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, repeats array<struct<begin: long, end: long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every window of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, `repeats` (the maximal removed spans, end-exclusive) and `kept_bytes`, which is binary
    because a span boundary may fall inside a character. Nothing is removed from null, empty or short texts. Duplicates
    within a document or between rows with the same id are ignored, and rows with a null id are ordered last.
    `shard_bytes` is the target size of one suffix array and does not affect the result.
    """
    if min_bytes < 1 or shard_bytes < 1:
        raise ValueError("min_bytes and shard_bytes must be at least 1")
    repeated_spans = _find_repeated_spans(
        select_keyed_texts(docs), min_bytes, shard_bytes
    )
    annotated = annotate(
        docs, repeated_spans, lambda document: {"repeats": document["spans"]}
    )
    return expand_struct(
        annotated,
        _remove_spans(text_or_empty(), col("repeats")),
        ["n_bytes", "n_removed", "repeats", "kept_bytes"],
    )


@stored
def _find_repeated_spans(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    segments = map_with_fingerprint_counts(
        texts,
        partial(_anchor_sets, width=width),
        partial(_extract_shared_segments, width=width),
        _SEGMENT_SCHEMA,
    )
    segments = materialize(segments.withColumn("n_bytes", octet_length("text")))
    key_sizes = materialize(
        segments.groupBy("home").agg(F.sum("n_bytes").alias("home_bytes"))
    )
    is_skewed = col("home_bytes") > shard_bytes
    totals = key_sizes.agg(
        F.sum("home_bytes"), F.sum(when(is_skewed, col("home_bytes")))
    ).first()
    n_shards, n_ranges = (math.ceil((total or 1) / shard_bytes) for total in totals)

    segments = lookup(segments, key_sizes.filter(is_skewed), ["home"]).withColumn(
        "is_spread", col("home_bytes").isNotNull()
    )
    shard = pmod(F.hash("home", when(col("is_spread"), col("strand"))), lit(n_shards))
    sharded = segments.select(
        *DOC_KEY, "begin", "text", "is_spread", shard.alias("shard")
    )
    search = partial(_search_shard, width=width, n_ranges=n_ranges)
    shard_results = materialize(
        map_groups(sharded, "shard", n_shards, search, _SHARD_RESULT_SCHEMA)
    )

    suffixes = shard_results.filter(col("receiver").isNotNull()).select(
        "receiver", "sender", "records"
    )
    cross_shard_spans = map_groups(
        suffixes,
        "receiver",
        n_ranges,
        partial(_merge_shards, width=width),
        _SPAN_SCHEMA,
    )
    local_spans = shard_results.filter(col("receiver").isNull()).select(
        cross_shard_spans.columns
    )
    return (
        local_spans.union(cross_shard_spans)
        .groupBy(DOC_KEY)
        .agg(collect_list(struct("begin", "end")).alias("spans"))
    )


def _string_hashes(content: TextBytes, width: int) -> np.ndarray:
    return scramble(window_hashes(content.packed(slice(None), width), width, 8))


def _winnow_anchors(content: TextBytes, width: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's text index, its hash, and the first and last window that selected it."""
    ngram_size = max(1, width // 2)
    ngram_hashes = _string_hashes(content, ngram_size)
    text_idx, anchor_pos, first, last = winnow(
        ngram_hashes, content.bounds, width, ngram_size
    )
    return text_idx, scramble(ngram_hashes[anchor_pos]), first, last


def _anchor_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    anchor_sets = []
    for rows in iter_row_slices(texts, _SCAN_BYTES):
        content = TextBytes(texts[rows])
        _, anchors, first, _ = _winnow_anchors(content, width)
        anchor_sets += map(
            distinct, split_by_bounds(anchors, np.searchsorted(first, content.bounds))
        )
    return anchor_sets


def _extract_shared_segments(
    block: pa.Table, census: SharedFingerprints, width: int
) -> pa.Table:
    """Extract the text segments whose anchors occur in other documents and have the same partition key."""
    segment_batches = []
    for batch in rebatch_by_size(block.to_batches(), _SCAN_BYTES):
        content = TextBytes(batch["text"])
        text_idx, anchors, first, last = _winnow_anchors(content, width)
        shared_idx, counts, partition_keys = census.look_up(anchors)
        text_idx, anchors, first, last = (
            text_idx[shared_idx],
            anchors[shared_idx],
            first[shared_idx],
            last[shared_idx],
        )
        n_skipped = shared_idx - np.arange(len(shared_idx))
        chunk_ids = np.cumsum(anchors % _ANCHORS_PER_SEGMENT == 0)
        begins, ends = find_run_bounds(
            text_idx,
            partition_keys,
            n_skipped,
            chunk_ids,
            (first - content.bounds[text_idx]) // _MAX_SEGMENT_BYTES,
        )
        text_idx, begin, end = text_idx[begins], first[begins], last[ends - 1] + width
        ids, variants = (
            column[text_idx] for column in to_numpy_columns(batch, *DOC_KEY)
        )
        n_salts = np.minimum.reduceat(counts, begins) // _COPIES_PER_SALT + 1
        min_hash = np.minimum.reduceat(anchors, begins).view(np.int64)
        data = content.data.tobytes()
        columns = {
            "id": ids,
            "variant": variants,
            "begin": begin - content.bounds[text_idx],
            "home": partition_keys[begins],
            "strand": min_hash ^ (scramble(ids ^ variants).view(np.int64) % n_salts),
            "text": pa.array(
                [data[start:stop] for start, stop in zip(begin.tolist(), end.tolist())],
                pa.binary(),
            ),
        }
        segment_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(segment_batches).combine_chunks()


def _search_shard(pieces: pa.Table, width: int, n_ranges: int) -> pa.Table:
    """Return a shard's duplicate spans, plus messages with the sorted suffixes that may also occur in other shards."""
    content = TextBytes(pieces["text"].combine_chunks())
    ids, variants, offsets, is_salted = to_numpy_columns(
        pieces, *DOC_KEY, "begin", "is_spread"
    )
    order, rank = sort_suffixes(content.data, width)
    prefix_group = np.cumsum(
        compute_lcp_array(content.data, order, rank, width) < width, dtype=np.int32
    )
    segment_of_byte = parent_indices(np.diff(content.bounds))
    is_full_window = np.zeros(len(order), bool)
    is_full_window[
        concat_ranges(content.bounds[:-1], np.diff(content.bounds) - width + 1)
    ] = True
    starts = order[is_full_window[order]]
    prefix_group = prefix_group[is_full_window[order]]
    segment_idx = segment_of_byte[starts]
    is_duplicate = _is_later_duplicate(prefix_group, ids[segment_idx])

    shift = offsets - content.bounds[:-1]
    duplicate_starts = np.sort(starts[is_duplicate])
    run_begins, run_ends = find_run_bounds(
        duplicate_starts - np.arange(len(duplicate_starts)),
        segment_of_byte[duplicate_starts],
    )
    span_segment = segment_of_byte[duplicate_starts[run_begins]]
    begin = duplicate_starts[run_begins]
    end = duplicate_starts[run_ends - 1] + width
    spans = _span_rows(
        ids[span_segment],
        variants[span_segment],
        begin + shift[span_segment],
        end + shift[span_segment],
    )

    needs_merge = ~is_duplicate & is_salted[segment_idx]
    starts = starts[needs_merge]
    segment_idx = segment_idx[needs_merge]
    strings = (
        np.ascontiguousarray(sliding_window_view(content.data, width)[starts])
        .view(f"S{width}")
        .reshape(-1)
    )
    suffixes = np.rec.fromarrays(
        [strings, ids[segment_idx], variants[segment_idx], starts + shift[segment_idx]],
        dtype=_suffix_dtype(width),
    )
    messages = pack_messages(
        suffixes,
        _string_hashes(content, width)[starts] % n_ranges,
        pieces["shard"][0].as_py(),
    )
    return pa.concat_tables([spans, messages], promote_options="default")


def _merge_shards(parcels: pa.Table, width: int) -> pa.Table:
    shards, suffixes = unpack_messages(parcels, _suffix_dtype(width))
    suffixes = suffixes[merge_order(suffixes["string"], *find_run_bounds(shards))]
    duplicates = suffixes[_is_later_duplicate(suffixes["string"], suffixes["id"])]
    return _span_rows(
        duplicates["id"],
        duplicates["variant"],
        duplicates["begin"],
        duplicates["begin"] + width,
    )


def _is_later_duplicate(sorted_keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted keys that also occur in a document with a smaller id."""
    begins, ends = find_run_bounds(sorted_keys)
    return ids > np.repeat(np.minimum.reduceat(ids, begins), ends - begins)


def _suffix_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("string", f"S{width}"), ("id", "<i8"), ("variant", "<i8"), ("begin", "<i8")]
    )


def _span_rows(*columns: np.ndarray) -> pa.Table:
    return pa.table(
        [np.ascontiguousarray(column, np.int64) for column in columns],
        names=[*DOC_KEY, "begin", "end"],
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_arrow(texts[rows], spans_per_text[rows])
                for rows in iter_row_slices(texts)
            ]
        )

    return remove_spans_udf(text, spans)


def _remove_spans_arrow(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    content = TextBytes(texts)
    text_idx, flat_spans = elements(spans)
    text_idx, begin, end = merge_spans(
        text_idx, *to_numpy_columns(flat_spans, "begin", "end")
    )
    columns = {
        "n_bytes": np.diff(content.bounds),
        "n_removed": np.bincount(text_idx, end - begin, len(texts)).astype(np.int64),
        "repeats": span_lists(text_idx, begin, end, len(texts)),
        "kept_bytes": remove_byte_spans(
            content, content.bounds[text_idx] + begin, content.bounds[text_idx] + end
        ),
    }
    return pa.record_batch(columns).to_struct_array()
