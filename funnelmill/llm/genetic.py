"""One island of a grouping genetic algorithm for bin packing (Falkenauer, J. Heuristics 1996).

A packing is an array that maps each item to its bin. Bins are numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

_DISPLACED = -1
_MAX_INJECTED_BINS = 6
_MAX_DISSOLVED_BINS = 6
_ORDER_NOISE = 0.03


class Island:
    """Evolves a population of packings for items with the given `sizes`, each at most `capacity`."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        volume_bound = -(-self._sizes.sum() // capacity)
        self.lower_bound = max(
            volume_bound, np.count_nonzero(self._sizes * 2 > capacity)
        )

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self._sizes)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> float:
        """Return the bin count minus a tie-breaking term that favors full or nearly empty bins."""
        fill_ratios = self._fills(bins) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2)) / 2

    def best_fit(self, bins: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each displaced item, largest first, to the fullest bin that has room for it."""
        items = np.flatnonzero(bins == _DISPLACED)
        noisy_sizes = self._sizes[items] * self._random.normal(1, noise, len(items))
        items = items[np.argsort(-noisy_sizes, kind="stable")]
        free_space = self._capacity - self._fills(bins)
        # Encode each bin as one integer, so the list sorts by free space and is cheap to search.
        scale = len(free_space) + len(items)
        n_bins = len(free_space)
        open_bins = np.flatnonzero(free_space)
        bin_keys = np.sort(free_space[open_bins] * scale + open_bins).tolist()
        assigned_bins = []
        for size in self._sizes[items].tolist():
            index = bisect_left(bin_keys, size * scale)
            if index < len(bin_keys):
                key = bin_keys.pop(index)
            else:
                key = self._capacity * scale + n_bins
                n_bins = n_bins + 1
            assigned_bins.append(key % scale)
            if key // scale > size:
                insort(bin_keys, key - size * scale)
        packed = bins.copy()
        packed[items] = assigned_bins
        return (np.cumsum(np.bincount(packed) > 0) - 1)[packed]

    def _trade_up(self, bins: np.ndarray) -> None:
        """Swap displaced items with smaller assigned ones to fill bins and make repair easier."""
        free_space = self._capacity - self._fills(bins)
        assigned = np.flatnonzero(bins != _DISPLACED)
        candidates = assigned[free_space[bins[assigned]] > 0]
        candidate_bins = bins[candidates]
        candidate_sizes = self._sizes[candidates]
        for item in np.flatnonzero(bins == _DISPLACED) if len(candidates) else ():
            gains = self._sizes[item] - candidate_sizes
            gains[gains > free_space[candidate_bins]] = 0
            if gains[best := gains.argmax()] > 0:
                bins[item], bins[candidates[best]] = candidate_bins[best], _DISPLACED
                candidates[best], candidate_sizes[best] = item, self._sizes[item]
                free_space[candidate_bins[best]] -= gains[best]

    def _some(self, choices: np.ndarray, max_count: int) -> np.ndarray:
        return np.unique(
            self._random.choice(choices, self._random.integers(1, max_count + 1))
        )

    def child(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over well-filled bins from `donor` into `receiver`, then mutate and repair.

        Receiver bins that contain an injected item are removed, along with a few of the emptiest
        bins. Their remaining items are displaced and reinserted by best fit.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(donor, self._some(well_filled, _MAX_INJECTED_BINS))
        emptiest = np.argsort(receiver_loads, kind="stable")[: 2 * _MAX_DISSOLVED_BINS]
        removed = np.append(
            receiver[is_injected], self._some(emptiest, _MAX_DISSOLVED_BINS)
        )
        bins = np.where(np.isin(receiver, removed), _DISPLACED, receiver)
        bins[is_injected] = (
            len(receiver_loads) + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        self._trade_up(bins)
        return self.best_fit(bins)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and variants with perturbed order."""
        unassigned = np.full(len(self._sizes), _DISPLACED)
        baseline = self.best_fit(unassigned)
        if baseline.max() < self.lower_bound:
            return [baseline]
        return [
            baseline,
            *(
                self.best_fit(unassigned, _ORDER_NOISE)
                for _ in range(population_size - 1)
            ),
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Evolve and return the top `population_size` packings, best first. Stop at a proven optimum."""
        by_cost = {self.cost(bins): bins for bins in packings}
        for _ in range(n_offspring):
            ranked = [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
            if ranked[0].max() < self.lower_bound:
                break
            receiver, donor = self._random.integers(len(ranked), size=(2, 2)).min(
                axis=1
            )
            child = self.child(ranked[receiver], ranked[donor])
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
