"""NumPy helpers for executor-side code: runs, ranges, hashing and winnowing."""

import numpy as np

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        np.sum(lengths)
    )


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text and return them in sorted order. Ends are exclusive."""
    if not len(text_indices):
        return text_indices, starts, ends
    text_offsets = text_indices.astype(np.int64) << 32
    order = np.argsort(text_offsets + starts)
    starts = (text_offsets + starts)[order]
    max_ends = np.maximum.accumulate((text_offsets + ends)[order])
    has_gap = starts[1:] > max_ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = max_ends[np.append(has_gap, True)]
    return starts >> 32, starts % 2**32, ends % 2**32


def binary_search(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the targets found in `sorted_values`, and the indices at which they were found."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    if len(sorted_values):
        found &= sorted_values.take(indices, mode="clip") == targets
    return found, indices[found]


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Extend sliding-window hashes of `current_width` items to `width` items, zero-padding past the end."""
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes * _MIX_MULTIPLIER_1
        combined ^= combined >> np.uint64(29)
        combined *= _MIX_MULTIPLIER_2
        combined[:-step] += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def winnow(
    hashes: np.ndarray, text_offsets: np.ndarray, width: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Anchor each window of `width` items at its minimum-hash n-gram, so equal windows get equal anchors.

    `hashes` holds the hash of the n-gram starting at each position, and `text_offsets` holds the text boundaries.
    Returns each anchor's text index, its position, and the first and last window that selected it (Schleimer,
    Wilkerson and Aiken, 2003).
    """
    min_hashes = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    ngrams_per_window = width - ngram_size + 1
    n_covered = 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    first_window, run_ends = find_run_bounds(min_hashes)
    positions = (min_hashes[first_window] & _LOW_32_BITS_MASK).astype(np.int64)
    text_indices = np.searchsorted(text_offsets, positions, side="right") - 1
    first_window = np.maximum(first_window, text_offsets[text_indices])
    last_window = np.minimum(run_ends - 1, text_offsets[text_indices + 1] - width)
    within_text = first_window <= last_window
    return (
        text_indices[within_text],
        positions[within_text],
        first_window[within_text],
        last_window[within_text],
    )
