"""Build per-shard suffix arrays and merge sorted suffixes across shards."""

import numpy as np

from ordertide.llm.arrays import find_run_bounds

# The first sort orders suffixes by this many bytes, at nine bits each so that the end of the data sorts first.
_INITIAL_DEPTH = 7
# Kasai's algorithm is sequential, so the scan is vectorized across chunks of this length.
_LCP_CHUNK_SIZE = 64


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first `depth` bytes, and each suffix's rank. Ties share a rank.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007): each pass doubles the sorted depth by
    ordering tied suffixes on the rank at a later offset, and skips groups that are already sorted.
    """
    size = len(data)
    sorted_depth = min(_INITIAL_DEPTH, depth)
    keys = _leading_bytes(data, sorted_depth)[:size]
    order = np.arange(size, dtype=np.int32)
    tied = np.arange(size, dtype=np.int32)
    rank = np.zeros(size + depth, np.int32)
    while True:
        key_order = np.argsort(keys)
        begins, ends = find_run_bounds(keys[key_order])
        suffixes = order[tied][key_order]
        order[tied] = suffixes
        rank[suffixes] = np.repeat(tied[begins] + 1, ends - begins)
        still_tied = np.repeat(ends - begins > 1, ends - begins)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        if sorted_depth == depth or not len(tied):
            return order, rank[:size]
        step = min(sorted_depth, depth - sorted_depth)
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + step]
        sorted_depth += step


def compute_lcp_array(
    data: np.ndarray, order: np.ndarray, rank: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at `depth`.

    Kasai et al. (2001): in text order, the LCP drops by at most one from one suffix to the next, so each comparison
    starts from that lower bound.
    """
    size = len(data)
    predecessor = np.empty(size, np.int32)
    predecessor[order] = np.append(size, order)[:size]
    is_tied = rank == np.append(rank, 0)[predecessor]
    lcp = np.where(is_tied, depth, 0).astype(np.int32)
    packed_prefixes = _leading_bytes(data, _INITIAL_DEPTH)
    for offset in range(_LCP_CHUNK_SIZE):
        positions = offset + _LCP_CHUNK_SIZE * np.flatnonzero(
            ~is_tied[offset::_LCP_CHUNK_SIZE]
        )
        if offset:
            # Tied suffixes are in arbitrary order, so they give no lower bound for the next suffix.
            lcp[positions] = np.where(
                is_tied[positions - 1], 0, np.maximum(lcp[positions - 1] - 1, 0)
            )
        while len(positions):
            current_lcp = lcp[positions]
            n_equal = _count_equal_leading_bytes(
                packed_prefixes[positions + current_lcp]
                ^ packed_prefixes[predecessor[positions] + current_lcp]
            )
            lcp[positions] = current_lcp + n_equal
            positions = positions[n_equal == _INITIAL_DEPTH]
    return lcp[order]


def merge_order(
    strings: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the indices that merge sorted runs of strings, combining runs pairwise by binary search."""
    runs = [np.arange(begin, end) for begin, end in zip(begins, ends)]
    while len(runs) > 1:
        pairs = zip(runs[::2], runs[1::2])
        merged = [
            np.insert(left, np.searchsorted(strings[left], strings[right]), right)
            for left, right in pairs
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]


def _leading_bytes(data: np.ndarray, count: int) -> np.ndarray:
    """Pack the first `count` bytes of every suffix, including the empty one, into order-preserving integers."""
    symbols = np.append(data.astype(np.int16) + 1, np.zeros(count, np.int16))
    packed = np.zeros(len(data) + 1, np.int64)
    for offset in range(count):
        packed <<= 9
        packed |= symbols[offset : offset + len(packed)]
    return packed


def _count_equal_leading_bytes(differences: np.ndarray) -> np.ndarray:
    return _INITIAL_DEPTH - np.searchsorted(
        512 ** np.arange(_INITIAL_DEPTH), differences, side="right"
    )
