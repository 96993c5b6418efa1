"""Blocks of sets compared within a single task, and the Jaccard threshold used to match them."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from weekbook.llm.batches import Hashes, get_parent_indices

# Number of elements per batch when counting overlaps. Candidates are pruned between batches.
STRETCH = 256


class Threshold(NamedTuple):
    """A minimum Jaccard similarity, stored as a fraction so that comparisons are exact."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Convert ``similarity`` to a rational threshold."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def reached(self, overlap, size, other_size):
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return self.denominator * overlap >= self.numerator * (
            size + other_size - overlap
        )

    def spare(self, size):
        """Return the maximum number of unshared elements a set can have and still match another."""
        return size * (self.denominator - self.numerator) // self.denominator


class SetBlock:
    """A block of sets and their groups, pruned to the elements that occur in at least two sets.

    ``paths`` holds each set's elements as ascending ranks in the global order, which is by document
    frequency and then by value. ``sizes`` holds the set sizes before pruning.
    """

    def __init__(
        self, sets: Hashes, doc_freqs: np.ndarray, sizes: np.ndarray, groups: np.ndarray
    ):
        _, first_indices, element_ids, local_counts = np.unique(
            sets.values, return_index=True, return_inverse=True, return_counts=True
        )
        shared_ids = np.flatnonzero(local_counts > 1)
        ranks = np.full(len(local_counts), -1)
        ranks[
            shared_ids[np.argsort(doc_freqs[first_indices[shared_ids]], kind="stable")]
        ] = np.arange(len(shared_ids))
        ranked_sets = Hashes(ranks[element_ids], sets.offsets).where(
            ranks[element_ids] >= 0
        )
        set_indices = get_parent_indices(ranked_sets.offsets)

        self.paths = np.split(ranked_sets.values, ranked_sets.offsets[1:-1])
        self.sizes = sizes
        self.groups = groups.copy()
        self._ends = ranked_sets.offsets[1:]
        self._entries = set_indices * len(shared_ids) + ranked_sets.values
        self._holder_bits = np.zeros((len(shared_ids), (len(sizes) + 7) // 8), np.uint8)
        np.add.at(
            self._holder_bits,
            (ranked_sets.values, set_indices >> 3),
            np.uint8(128 >> (set_indices & 7)),
        )

    def overlaps(self, elements: np.ndarray) -> np.ndarray:
        """Count how many of ``elements`` each set contains. Pass at most ``STRETCH`` elements."""
        membership = np.unpackbits(
            self._holder_bits[elements], axis=1, count=len(self.sizes)
        )
        return membership.sum(axis=0, dtype=np.uint16)

    def remaining(self, set_indices: np.ndarray, element: int) -> np.ndarray:
        """Count the elements ranked at or after ``element`` in each of the given sets."""
        search_keys = set_indices * len(self._holder_bits) + element
        return self._ends[set_indices] - np.searchsorted(self._entries, search_keys)

    def link(
        self, set_index: int, match_indices: np.ndarray, overlaps: np.ndarray
    ) -> None:
        """Merge the groups of a set and its matches under the smallest group id."""
        group_ids = np.append(self.groups[match_indices], self.groups[set_index])
        if group_ids.min() < group_ids.max():
            self.groups[np.isin(self.groups, group_ids, kind="sort")] = group_ids.min()


class PairBlock(SetBlock):
    """A block that records cross-group matches as ``(set, set, overlap)`` instead of merging."""

    def __init__(self, *args):
        super().__init__(*args)
        self.pairs = [np.empty((0, 3), np.int64)]

    def link(
        self, set_index: int, match_indices: np.ndarray, overlaps: np.ndarray
    ) -> None:
        """Record the pairs between a set and its matches in other groups."""
        pairs = np.column_stack(
            (np.full(len(match_indices), set_index), match_indices, overlaps)
        )
        self.pairs.append(pairs[self.groups[match_indices] != self.groups[set_index]])
