"""A single island of an island-model grouping genetic algorithm for bin packing.

A *packing* is an array mapping each item to its bin, with bins numbered consecutively from 0. Genes are
whole bins rather than items. Item sizes must be sorted in descending order.
"""

from bisect import bisect_left, insort

import numpy as np

# Per-child limits on the bins injected by crossover and the underfilled bins removed by mutation.
_MAX_INJECTED = 6
_MAX_DISSOLVED = 6


class Island:
    """Genetic operators for evolving a population of packings of the same items."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            -(-int(self.sizes.sum()) // capacity),
            int((2 * self.sizes > capacity).sum()),
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to emptying a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, pop_size: int) -> list[np.ndarray]:
        """Build the initial population from one best-fit decreasing packing and randomised greedy packings.
        This guarantees that the result is never worse than best-fit decreasing."""
        return [
            self.best_fit(np.full(len(self.sizes), -1)),
            *(self._tight_packing() for _ in range(pop_size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], pop_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it sorted by ascending cost. Each generation produces one child,
        which replaces the worst packing if it has a lower cost."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            best_costs = sorted(packings_by_cost)[:pop_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in best_costs}
            if best_costs[0][0] == self.fewest_bins:
                break
            i, j, donor_idx = self.random.integers(len(best_costs), size=3)
            child = self.crossover(
                packings_by_cost[best_costs[min(i, j)]],
                packings_by_cost[best_costs[donor_idx]],
            )
            packings_by_cost[self.cost(child)] = child
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)[:pop_size]]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting donor bins into the recipient, preferring bins that pack their items tighter.

        Recipient bins that would hold duplicate items are removed, along with a few underfilled bins as a
        mutation step. The displaced items are reinserted using best fit.
        """
        recipient_loads = self.loads(recipient)
        donor_loads = self.loads(donor)
        gain = donor_loads - np.bincount(
            donor, recipient_loads[recipient]
        ) / np.bincount(donor)
        is_injected = self._draw(np.maximum(gain, 0) * donor_loads, _MAX_INJECTED)[
            donor
        ]
        is_removed = self._draw((self.capacity - recipient_loads) ** 2, _MAX_DISSOLVED)
        is_removed[recipient[is_injected]] = True
        child = np.where(is_removed[recipient], -1, recipient)
        child[is_injected] = len(recipient_loads) + donor[is_injected]
        return self.best_fit(child)

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item (bin -1), largest first, in the fullest bin with enough free capacity."""
        is_assigned = partial_packing >= 0
        stride = len(partial_packing) + 1
        loads = np.bincount(
            partial_packing[is_assigned], self.sizes[is_assigned], minlength=1
        ).astype(np.int64)
        packing = (np.cumsum(loads > 0) - 1)[partial_packing]
        loads = loads[loads > 0]
        # Encode each open bin as free_capacity * stride + bin, so one sorted list orders them by free capacity.
        open_bins = np.sort(
            ((self.capacity - loads) * stride + np.arange(len(loads)))[
                loads < self.capacity
            ]
        ).tolist()
        n_bins, assignments = len(loads), []
        for size in self.sizes[~is_assigned].tolist():
            idx = bisect_left(open_bins, size * stride)
            if idx < len(open_bins):
                encoded_bin = open_bins.pop(idx)
            else:
                encoded_bin = self.capacity * stride + n_bins
                n_bins = n_bins + 1
            assignments.append(encoded_bin % stride)
            insort(open_bins, encoded_bin - size * stride)
        packing[~is_assigned] = assignments
        return packing

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Return a boolean mask of 1 to ``max_samples`` entries, chosen by weighted sampling with replacement."""
        cumulative = np.cumsum(weights + 1e-9)
        mask = np.zeros(len(weights), bool)
        mask[
            np.searchsorted(
                cumulative,
                cumulative[-1]
                * self.random.random(self.random.integers(max_samples) + 1),
            )
        ] = True
        return mask

    def _tight_packing(self) -> np.ndarray:
        """Greedily fill each bin, largest item first, finishing with a random pair that fits exactly if possible."""
        size_counts = np.bincount(self.sizes, minlength=self.capacity + 1)
        next_item = (len(self.sizes) - np.cumsum(size_counts)).tolist()
        available_sizes = np.flatnonzero(size_counts).tolist()
        packing = np.empty(len(self.sizes), np.int64)
        current_bin = 0
        free_capacity = self.capacity
        while available_sizes:
            if free_capacity < available_sizes[0]:
                current_bin = current_bin + 1
                free_capacity = self.capacity
            selected_sizes = [
                available_sizes[bisect_left(available_sizes, free_capacity + 1) - 1]
            ]
            if (
                selected_sizes[0] < free_capacity < self.capacity
                and free_capacity >= 2 * available_sizes[0]
            ):
                selected_sizes = (
                    self._exact_pair(size_counts, free_capacity) or selected_sizes
                )
            for size in selected_sizes:
                packing[next_item[size]] = current_bin
                next_item[size] += 1
                size_counts[size] -= 1
                free_capacity -= size
                if not size_counts[size]:
                    available_sizes.remove(size)
        return packing

    def _exact_pair(self, size_counts: np.ndarray, free_capacity: int) -> list[int]:
        n_pairs = size_counts[: free_capacity + 1] * size_counts[free_capacity::-1]
        if free_capacity % 2 == 0:
            n_pairs[free_capacity // 2] -= size_counts[free_capacity // 2]
        cumulative = n_pairs.cumsum()
        if not cumulative[-1]:
            return []
        size = int(
            cumulative.searchsorted(self.random.random() * cumulative[-1], "right")
        )
        return [size, free_capacity - size]
