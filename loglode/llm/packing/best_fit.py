"""Best-fit-decreasing bin packing, as in Ding et al., "Fewer Truncations Improve Language Modeling" (2024)."""

from collections import defaultdict
from collections.abc import Sequence


class CapacityTree:
    """Index of open bins by free space, backed by a segment tree that stores the maximum free space in each range."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._bins = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin as available for more items."""
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for a positive ``size`` and return its id and free space, or None if no bin fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < size)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each item's start offset in the concatenated bins. Items of equal size are placed in input order."""
    open_bins = CapacityTree(capacity)
    num_bins = 0
    offsets = [0] * len(sizes)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_id, free_space = open_bins.take_tightest(sizes[item_index]) or (
            num_bins,
            capacity,
        )
        num_bins = max(num_bins, bin_id + 1)
        offsets[item_index] = (bin_id + 1) * capacity - free_space
        open_bins.add(bin_id, free_space - sizes[item_index])
    return offsets
