"""T-occurrence search by DivideSkip (Li, Lu and Lu, ICDE 2008) in one block of token sets."""

import heapq
import math

import numpy as np

from coinstrata.llm.words import counts_to_offsets, is_run_start, mix64, concat_ranges

# Coefficient from the paper: the cost of one binary search step relative to merging one entry.
_PROBE_COST = 0.1
_STRIDE = 512


class InvertedLists:
    """Inverted index mapping each token to the sorted IDs of the sets that contain it.

    Set ``i`` consists of the distinct tokens ``tokens[offsets[i]:offsets[i + 1]]``. Among
    near-duplicates most tokens have identical posting lists, so each distinct list is stored once
    and weighted during search.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._size = len(offsets) - 1
        order = np.argsort(tokens, kind="stable")
        set_ids = np.repeat(np.arange(self._size), np.diff(offsets))[order]
        starts = np.flatnonzero(is_run_start(tokens[order]))
        self._tokens = tokens[order[starts]]
        hashes = np.add.reduceat(
            mix64(mix64(set_ids.astype(np.uint64) + np.uint64(1))), starts
        )
        _, unique_indices, self._list_of_token = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(starts, append=len(tokens))[unique_indices]
        self._bounds = counts_to_offsets(self._lengths)
        self._holders = set_ids[concat_ranges(starts[unique_indices], self._lengths)]
        # Pack all posting lists into one sorted array so a single call can search many of them.
        list_ids = np.repeat(np.arange(len(unique_indices)), self._lengths)
        self._entries = list_ids * self._size + self._holders

    def search(
        self, tokens: np.ndarray, threshold: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find sets with IDs below ``id_limit`` that contain at least ``threshold`` of ``tokens``.

        Returns their IDs and exact overlap counts. The short posting lists are merged to find
        candidates that could still reach the threshold, and only those are looked up in the long
        lists.
        """
        indices = np.minimum(
            np.searchsorted(self._tokens, tokens), len(self._tokens) - 1
        )
        indices = indices[self._tokens[indices] == tokens]
        if len(indices) < threshold or id_limit == 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids, weights = np.unique(self._list_of_token[indices], return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids])
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]
        probe_budget = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = np.searchsorted(
            np.cumsum(weights), min(probe_budget, threshold - 1), side="right"
        )
        min_weight = threshold - weights[:n_long].sum()
        ids, overlaps = self._merge_skip(
            list_ids[n_long:], weights[n_long:], min_weight, id_limit
        )
        overlaps += self._probe(list_ids[:n_long], weights[:n_long], ids)
        return ids[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _merge_skip(
        self, list_ids: np.ndarray, weights: np.ndarray, min_weight: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and total posting list weights of the sets that reach ``min_weight``.

        Lists are popped from a heap ordered by head entry until their weight reaches
        ``min_weight``. No set below the last popped head can qualify, so all popped lists skip to
        that pivot. The next ``_STRIDE`` set IDs are then counted in one vectorized step.
        """
        heads = self._holders[self._bounds[list_ids]]
        heap = list(zip(heads.tolist(), list_ids.tolist(), weights.tolist()))
        heapq.heapify(heap)
        candidates = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int64)]
        while heap:
            popped, weight = [], 0
            while heap and weight < min_weight:
                popped.append(heapq.heappop(heap))
                weight += popped[-1][2]
            pivot = popped[-1][0]
            if weight < min_weight or pivot >= id_limit:
                break
            stop = min(pivot + _STRIDE, id_limit)
            while heap and heap[0][0] < stop:
                popped.append(heapq.heappop(heap))
            _, list_ids, weights = map(np.array, zip(*popped))
            starts = np.searchsorted(self._entries, list_ids * self._size + pivot)
            ends = np.searchsorted(self._entries, list_ids * self._size + stop)
            set_ids = self._holders[concat_ranges(starts, ends - starts)]
            counts = np.bincount(set_ids - pivot, np.repeat(weights, ends - starts))
            candidates.append(pivot + np.flatnonzero(counts >= min_weight))
            overlaps.append(counts[counts >= min_weight].astype(np.int64))
            active = (ends < self._bounds[list_ids + 1]) & (stop < id_limit)
            heads = self._holders[ends[active]]
            for entry in zip(
                heads.tolist(), list_ids[active].tolist(), weights[active].tolist()
            ):
                heapq.heappush(heap, entry)
        return np.concatenate(candidates), np.concatenate(overlaps)

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, set_ids: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the given posting lists that contain each set, using binary search."""
        keys = list_ids[:, None] * self._size + set_ids
        indices = np.minimum(
            np.searchsorted(self._entries, keys), len(self._entries) - 1
        )
        return ((self._entries[indices] == keys) * weights[:, None]).sum(axis=0)
