"""One island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array that maps each item to a bin ID. Bin IDs are contiguous and start at 0.
"""

from bisect import bisect_left, insort

import numpy as np

UNASSIGNED = -1

# Maximum number of bins injected by a crossover and removed by a mutation.
CROSSOVER_BINS = 24
MUTATION_BINS = 8


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then ever noisier item orders."""
        empty = np.full(len(self.lengths), UNASSIGNED)
        return [
            self.best_fit(
                empty, self.lengths * self.random.normal(1, noise, len(empty))
            )
            for noise in np.linspace(0, 0.1, count)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Evolve with replace-worst selection and return the top ``size`` packings, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )
        lower_bound = -(-self.lengths.sum() // self.capacity)
        for _ in range(n_offspring):
            if ranked[0][0][0] == lower_bound:
                break
            first, second, donor = self.random.integers(len(ranked), size=3)
            child = self.crossover(ranked[min(first, second)][1], ranked[donor][1])
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then uneven loads, which bring a bin nearer empty."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a sample of the donor's well-filled bins, intact, into the receiver.

        Receiver bins that now contain a duplicate item are removed. As a mutation, so are a few
        bins with spare capacity. The displaced items are reinserted with best-fit decreasing.
        """
        loads = self._fills(donor)
        injected_bins = np.zeros(len(loads), bool)
        injected_bins[self._some(loads >= np.median(loads), CROSSOVER_BINS)] = True
        injected_items = injected_bins[donor]

        free_space = self.capacity - self._fills(receiver)
        removed_bins = np.zeros(len(free_space), bool)
        removed_bins[receiver[injected_items]] = True
        removed_bins[self._some(free_space + 1e-9, MUTATION_BINS)] = True
        partial = np.where(removed_bins[receiver], UNASSIGNED, receiver)
        return self.best_fit(
            np.where(injected_items, len(free_space) + donor, partial), self.lengths
        )

    def best_fit(self, partial: np.ndarray, priority: np.ndarray) -> np.ndarray:
        """Assign each unassigned item, in descending priority, to the fullest bin it fits in."""
        is_assigned = partial != UNASSIGNED
        packing = partial.copy()
        packing[is_assigned] = (np.cumsum(np.bincount(partial[is_assigned]) > 0) - 1)[
            partial[is_assigned]
        ]
        free_space = self.capacity - np.bincount(
            packing[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        pending = np.flatnonzero(~is_assigned)
        pending = pending[np.argsort(-priority[pending], kind="stable")]

        # Encode each open bin as one integer that sorts by free space: free_space * scale + bin_id.
        scale = len(packing)
        n_bins = len(free_space)
        assignments = []
        open_bins = np.sort(
            (free_space * scale + np.arange(n_bins))[free_space > 0]
        ).tolist()
        for length in self.lengths[pending].tolist():
            index = bisect_left(open_bins, length * scale)
            if index < len(open_bins):
                remaining, bin_id = divmod(open_bins.pop(index), scale)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length) * scale + bin_id)
        packing[pending] = assignments
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _some(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample up to ``max_bins`` bins with replacement, in proportion to ``weights``."""
        count = self.random.integers(1, max_bins + 1)
        return self.random.choice(len(weights), count, p=weights / weights.sum())
