"""Vectorized byte and word access to Arrow text columns within tasks, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ordertide.llm.arrays import (
    parent_indices,
    concat_ranges,
    find_run_bounds,
    scramble,
)

# Approximate amount of text processed per chunk, which keeps a task's arrays small and in the CPU cache.
CHUNK_BYTES = 2**18
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


class TextBytes:
    """The UTF-8 bytes of a text array, concatenated in `data`. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        size = offsets[-1] - offsets[0]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(data_buffer or b"", np.uint8, size, offsets[0])
        self.bounds = offsets - offsets[0]
        self.data = padded[:size]
        self._eight_from = np.ndarray(size, "<u8", padded, strides=(1,))

    def packed(
        self, positions: np.ndarray | slice, count: np.ndarray | int
    ) -> np.ndarray:
        """Pack the `count` bytes (at most eight) starting at each position into a little-endian uint64."""
        return self._eight_from[positions] & _BYTE_MASKS[np.minimum(count, 8)]


class WordSpans:
    """Word offsets for a text array: word j spans bytes `begin[j]` to `end[j]`, and text i starts at word `bounds[i]`.

    Words are delimited by ASCII whitespace, and also by ASCII punctuation when `letters_only` is set.
    """

    def __init__(self, texts: pa.Array, letters_only: bool = False):
        self.bytes = TextBytes(texts)
        is_word_byte = (_LETTER_OR_DIGIT if letters_only else _NOT_SPACE).take(
            self.bytes.data
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bytes.bounds] = False
        self.begin = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.end = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.begin, self.bytes.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        lengths = self.end - self.begin
        word_hashes = scramble(self.bytes.packed(self.begin, lengths)) + lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = long_words[parent_indices(n_tail_blocks)]
        offset = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail = self.bytes.packed(
            self.begin[word_idx] + offset, lengths[word_idx] - offset
        )
        word_hashes[long_words] += np.add.reduceat(
            scramble(tail ^ scramble(offset)), np.cumsum(n_tail_blocks) - n_tail_blocks
        )
        return word_hashes


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(WordSpans(texts[rows]).counts) for rows in iter_row_slices(texts)]
        )

    return count(text)


def iter_row_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices of about `target_bytes` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    begins, ends = find_run_bounds((np.cumsum(lengths) - lengths) // target_bytes)
    return map(slice, begins.tolist(), ends.tolist())


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `target_bytes` in its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], target_bytes)
    )


def split_by_bounds(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Split `values` into one slice per pair of consecutive bounds."""
    return [values[begin:end] for begin, end in pairwise(bounds.tolist())]


def to_numpy_columns(
    data: pa.RecordBatch | pa.Table | pa.StructArray, *names: str
) -> list[np.ndarray]:
    """Convert the named columns or struct fields to NumPy arrays. They must be numeric and non-null."""
    return [
        (
            data.field(name) if isinstance(data, pa.StructArray) else data[name]
        ).to_numpy()
        for name in names
    ]


def elements(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements. Null lists are treated as empty."""
    return (
        parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def remove_byte_spans(
    content: TextBytes, begins: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Return the texts with the given spans of `content.data` removed. Spans must be sorted and disjoint."""
    keep_mask = np.ones(len(content.data), bool)
    removed_positions = concat_ranges(begins, ends - begins)
    keep_mask[removed_positions] = False
    offsets = (
        content.bounds - np.searchsorted(removed_positions, content.bounds)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content.data[keep_mask])]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def span_lists(
    text_indices: np.ndarray, begins: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group spans into one list of (`begin`, `end`) structs per text. Spans must be sorted by `text_indices`."""
    spans = pa.StructArray.from_arrays(
        [pa.array(begins, pa.int64()), pa.array(ends, pa.int64())], ["begin", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), spans
    )
