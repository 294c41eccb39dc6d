"""T-occurrence search over the inverted index of one tile of documents.

DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008) splits a
query's posting lists by length, merges the short ones with a heap, and probes the long ones only for the resulting
candidates.

Clusters of near-duplicates would make every posting list long, so the lists are compressed. Identical lists are
deduplicated and weighted. Similar sets get adjacent ids, so each list can be run-length encoded as a few runs. The heap
merge advances by blocks of ids; in a small tile, each block is a single set.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from ordertide.llm.arrays import (
    distinct,
    binary_search,
    parent_indices,
    concat_ranges,
    find_run_bounds,
    scramble,
)

# Cost of a probe relative to a merge step, as measured in the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085
_MAX_BLOCKS = 16


class InvertedIndex:
    """Maps each token to the sets containing it. Each set is a non-empty, ascending array of distinct tokens."""

    def __init__(self, token_sets: Sequence[np.ndarray]):
        self._set_of_number = np.array(
            sorted(range(len(token_sets)), key=lambda i: token_sets[i][:8].tolist())
        )
        sorted_sets = [token_sets[i] for i in self._set_of_number]
        tokens = np.concatenate(sorted_sets)
        order = np.argsort(tokens, kind="stable")
        postings = parent_indices(
            np.array([len(token_set) for token_set in sorted_sets])
        )[order]
        starts, ends = find_run_bounds(tokens[order])
        self._tokens = tokens[order[starts]]
        signatures = np.add.reduceat(
            scramble(np.arange(len(token_sets)))[postings], starts
        )
        _, unique_indices, self._list_of_token = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._lengths = (ends - starts)[unique_indices]
        list_ids = parent_indices(self._lengths)
        postings = postings[concat_ranges(starts[unique_indices], self._lengths)]

        # Store the run boundaries of all posting lists in one sorted array, encoded as list id * stride + set id.
        self._stride = len(token_sets) + 1
        entries = list_ids * self._stride + postings
        starts, ends = find_run_bounds(entries - np.arange(len(entries)))
        self._edges = np.stack([entries[starts], entries[ends - 1] + 1], axis=1).ravel()
        self._edge_numbers = self._edges % self._stride
        self._first_edge = np.searchsorted(
            self._edges, np.arange(len(unique_indices) + 1) * self._stride
        )

        self._block_size = math.ceil(len(token_sets) / _MAX_BLOCKS)
        blocks = distinct(list_ids * _MAX_BLOCKS + postings // self._block_size)
        self._blocks = (blocks % _MAX_BLOCKS).tolist()
        self._first_block = np.searchsorted(
            blocks, np.arange(len(unique_indices) + 1) * _MAX_BLOCKS
        ).tolist()

    def search(
        self, tokens: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlap counts of the sets containing at least `min_overlap` of `tokens`.

        `tokens` must be distinct, and `min_overlap` must be at least 1.
        """
        weights = np.bincount(
            self._list_of_token[binary_search(self._tokens, tokens)[1]]
        )
        list_ids = np.flatnonzero(weights)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        max_long_weight = min(
            min_overlap - 1, min_overlap / (_PROBE_COST * math.log2(self._stride) + 1)
        )
        long_lists, short_lists = np.split(
            list_ids,
            [
                np.searchsorted(
                    np.cumsum(weights[list_ids]), max_long_weight, side="right"
                )
            ],
        )
        min_short_overlap = min_overlap - int(weights[long_lists].sum())

        block_lists = [
            self._blocks[self._first_block[list_id] : self._first_block[list_id + 1]]
            for list_id in short_lists.tolist()
        ]
        block_starts = self._block_size * np.array(
            merge_skip(block_lists, weights[short_lists].tolist(), min_short_overlap),
            np.int64,
        )
        candidates = concat_ranges(
            block_starts,
            np.minimum(len(self._set_of_number) - block_starts, self._block_size),
        )
        overlaps = self._probe(candidates, short_lists, weights[short_lists])
        candidates = candidates[overlaps >= min_short_overlap]
        overlaps = overlaps[overlaps >= min_short_overlap]
        overlaps += self._probe(candidates, long_lists, weights[long_lists])
        return (
            self._set_of_number[candidates[overlaps >= min_overlap]],
            overlaps[overlaps >= min_overlap],
        )

    def _probe(
        self, candidates: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the lists containing each candidate, driving the binary search from the smaller side."""
        edge_counts = self._first_edge[list_ids + 1] - self._first_edge[list_ids]
        if len(candidates) * len(list_ids) <= edge_counts.sum():
            return weights @ (
                np.searchsorted(
                    self._edges, list_ids[:, None] * self._stride + candidates, "right"
                )
                % 2
            )
        positions = np.searchsorted(
            candidates,
            self._edge_numbers[concat_ranges(self._first_edge[list_ids], edge_counts)],
        )
        run_weights = np.repeat(weights, edge_counts // 2)
        start_weights, end_weights = (
            np.bincount(positions[offset::2], run_weights, len(candidates) + 1)
            for offset in (0, 1)
        )
        return np.cumsum(start_weights - end_weights)[:-1].astype(np.int64)


def merge_skip(
    posting_lists: Sequence[list[int]], weights: Sequence[int], min_weight: int
) -> list[int]:
    """Return the values that occur in sorted posting lists with a combined weight of at least `min_weight`.

    Lists are popped from the heap until their total weight reaches the threshold. No value below the last popped head
    can qualify, so all popped lists skip ahead to it.
    """
    heap = [
        (values[0], list_id) for list_id, values in enumerate(posting_lists) if values
    ]
    heapq.heapify(heap)
    matches = []
    while heap:
        min_value = head = heap[0][0]
        popped, total_weight = [], 0
        while heap and (total_weight < min_weight or heap[0][0] == min_value):
            head, list_id = heapq.heappop(heap)
            popped.append(list_id)
            total_weight += weights[list_id]
        if total_weight < min_weight:
            break
        if head == min_value:
            matches.append(head)
            head += 1
        for list_id in popped:
            position = bisect_left(posting_lists[list_id], head)
            if position < len(posting_lists[list_id]):
                heapq.heappush(heap, (posting_lists[list_id][position], list_id))
    return matches
