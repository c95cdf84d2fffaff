"""Best-fit bin packing in logarithmic time per item (Ding et al. 2024), faster for runs of equal-sized items."""

from __future__ import annotations

from typing import NamedTuple


class Placement(NamedTuple):
    """``n_bins`` consecutive bins from ``first_bin``, each filled in order with ``per_bin`` items from ``offset``."""

    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


class BestFitPacker:
    """Tracks open bins in a segment tree whose leaf ``r`` represents the bins with ``r`` units of free space.

    Each node stores the maximum free space in its subtree. An empty bin is always available. Identically
    filled bins are stored as one range of IDs, so memory depends on the capacity rather than the item count.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_by_room: dict[int, list[range]] = {}
        self._put_back(range(1 << 62), capacity)

    def place(self, size: int, count: int) -> list[Placement]:
        """Assign each of ``count`` equal-sized items to the bin with the least free space that fits it.

        A bin that receives an item remains the best fit for the following items until they no longer fit.
        """
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"An item of size {size} does not fit bins of capacity {self._capacity}"
            )
        placements = []
        while count:
            free_space = self._tightest_room(size)
            per_bin = min(free_space // size, count)
            bins = self._take(free_space, count // per_bin)
            self._put_back(bins, free_space - per_bin * size)
            placements.append(
                Placement(bins.start, len(bins), per_bin, self._capacity - free_space)
            )
            count -= len(bins) * per_bin
        return placements

    def _tightest_room(self, size: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        return node - self._first_leaf

    def _take(self, free_space: int, max_bins: int) -> range:
        bins = self._bins_by_room[free_space].pop()
        if not self._bins_by_room[free_space]:
            self._set_leaf(free_space, 0)
        self._put_back(bins[max_bins:], free_space)
        return bins[:max_bins]

    def _put_back(self, bins: range, free_space: int) -> None:
        if bins and free_space:
            self._bins_by_room.setdefault(free_space, []).append(bins)
            self._set_leaf(free_space, free_space)

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
