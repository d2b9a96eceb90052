"""T-occurrence search over a task-local inverted index (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from funnelmill.llm.arrays import mix64, run_indices, run_start_mask

# The paper's coefficient for the cost of a binary search probe relative to a heap merge step.
_PROBE_COST = 0.0085


class InvertedLists:
    """An inverted index from each token to the sorted ids of the sets that contain it.

    Tokens that occur in exactly the same sets share one posting list, weighted by token count.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._count = len(sets)
        self._holders = run_indices([len(token_set) for token_set in sets])[order]
        self._starts = np.flatnonzero(run_start_mask(tokens[order]))
        self._lengths = np.diff(self._starts, append=len(order))
        self._tokens = tokens[order[self._starts]]
        # Encode (list, set) pairs in one sorted array, so many lists can be probed at once.
        self._postings = run_indices(self._lengths) * self._count + self._holders
        list_hashes = np.add.reduceat(
            mix64(self._holders.astype(np.uint64) + 1), self._starts
        )
        _, first_indices, inverse = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._list_of = first_indices[inverse]

    def _lists_for(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list ids for `tokens`, longest first, and the token count of each."""
        indices = np.searchsorted(self._tokens, tokens).clip(max=len(self._tokens) - 1)
        matched = indices[self._tokens[indices] == tokens]
        list_ids, weights = np.unique(self._list_of[matched], return_counts=True)
        order = np.argsort(-self._lengths[list_ids], kind="stable")
        return list_ids[order], weights[order]

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_count: int,
        is_candidate: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, count) for candidates occurring at least `min_count` times in the lists."""
        set_ids = memoryview(self._holders)
        starts = self._starts[list_ids]
        cursors = (
            self._holders[starts],
            starts,
            starts + self._lengths[list_ids],
            weights,
        )
        heap = list(zip(*(column.tolist() for column in cursors)))
        heapq.heapify(heap)
        while heap:
            top = heap[0][0]
            target = top + int(is_candidate[top:].argmax())
            if not is_candidate[target]:
                return
            popped, occurrences = [], 0
            while heap and heap[0][0] < max(target, top + 1):
                popped.append(heapq.heappop(heap))
                occurrences += popped[-1][3]
            if target == top and occurrences >= min_count:
                yield top, occurrences
                target += 1
            elif target == top:
                # Lists that can't reach `min_count` on their own can skip to the next list's head.
                while heap and occurrences + heap[0][3] < min_count:
                    popped.append(heapq.heappop(heap))
                    occurrences += popped[-1][3]
                target = heap[0][0] if heap else self._count
            for _, position, end, weight in popped:
                if (position := bisect_left(set_ids, target, position, end)) < end:
                    heapq.heappush(heap, (set_ids[position], position, end, weight))

    def search(
        self, tokens: np.ndarray, required: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        """Yield the ids of candidate sets that contain at least their `required` number of `tokens`.

        Uses DivideSkip: the short posting lists are merged with a reduced threshold, and each set
        that meets it is looked up in the long lists by binary search. The caller may clear entries
        of `is_candidate` between results to make the merge skip those sets.
        """
        if not is_candidate.any():
            return
        list_ids, weights = self._lists_for(tokens)
        threshold = int(required[is_candidate].min())
        if weights.sum() < threshold:
            return
        max_long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = np.searchsorted(
            np.cumsum(weights), min(max_long_weight, threshold - 1), "right"
        )
        min_count = threshold - int(weights[:n_long].sum())
        for set_id, count in self._merge_skip(
            list_ids[n_long:], weights[n_long:], min_count, is_candidate
        ):
            probes = list_ids[:n_long] * self._count + set_id
            nearest = self._postings.take(
                np.searchsorted(self._postings, probes), mode="clip"
            )
            if count + weights[:n_long][nearest == probes].sum() >= required[set_id]:
                yield set_id
