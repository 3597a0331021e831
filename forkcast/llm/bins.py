"""Bin packing for the bounded set of chunks within a single task. Each bin is a list of item indices."""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

# Allowed swaps as (outgoing, incoming) item counts for the bin being filled.
SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin that can fit it (as in Ding et al., 2024)."""
    bins, tree = [], CapacitySegmentTree(capacity)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_space, bin_id = tree.take_tightest(lengths[item]) or (capacity, len(bins))
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        tree.add(free_space - lengths[item], bin_id)
    return bins


class CapacitySegmentTree:
    """Max segment tree that indexes bins by free space for O(log(capacity)) best-fit lookups."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, free_space: int, bin_id: int) -> None:
        """Register a bin with the given free space."""
        self._bins.setdefault(free_space, []).append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin for `length` and return (free space, bin id), or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._n_leaves
        if len(self._bins[free_space]) == 1:
            self._set(free_space, 0)
        return free_space, self._bins[free_space].pop()

    def _set(self, free_space: int, value: int) -> None:
        node = self._n_leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def improve_by_swaps(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Improve a packing with moves and one-for-one or two-for-one swaps between underfull bins, dropping empty bins.

    Each step increases the sum of squared bin loads, so the local search always terminates. It stops when no improving
    step remains, or when the total slack is less than one bin's capacity, which means the bin count is optimal. Every
    item remains assigned to a bin after each step.

    Each pass visits bins from fullest to emptiest and applies the swaps that fill them most. Swap candidates come from
    an index, so the cost per bin is roughly independent of the number of bins.
    """
    open_bins = [
        _Bin(items, lengths, capacity)
        for items in bins
        if 0 < sum(lengths[i] for i in items) < capacity
    ]
    full_bins = [items for items in bins if sum(lengths[i] for i in items) == capacity]
    slack = sum(bin_.room for bin_ in open_bins)
    improved = True
    candidates = _SwapCandidateIndex(open_bins if slack >= capacity else [], capacity)
    while improved and slack >= capacity:
        improved = False
        for target in sorted(open_bins, key=lambda bin_: bin_.room):
            candidates.withdraw(target)
            while (
                target.is_underfull
                and slack >= capacity
                and (swap := candidates.best_trade(target))
            ):
                outgoing, source, incoming = swap
                candidates.withdraw(source)
                target.exchange(outgoing, incoming)
                source.exchange(incoming, outgoing)
                candidates.post(source)
                slack = slack - capacity * (not source.items)
                improved = True
            candidates.post(target)
    return full_bins + [bin_.items for bin_ in open_bins if bin_.items]


class _Bin:
    """A bin that can swap items. `ticket` identifies its current index entries, or is None if it is not indexed."""

    def __init__(self, items: list[int], lengths: Sequence[int], capacity: int):
        self.items = items
        self.room = capacity - sum(lengths[item] for item in items)
        self.ticket = None
        self._lengths, self._bundles = lengths, None

    @property
    def is_underfull(self) -> bool:
        return bool(self.items and self.room)

    def bundles(self, n_items: int) -> dict[int, tuple[int, ...]]:
        """Map each total length achievable with `n_items` items (0, 1 or 2) to one such combination of items."""
        if self._bundles is None:
            singles, pairs, duplicate_lengths = {}, {}, set()
            for item in self.items:
                if (length := self._lengths[item]) not in duplicate_lengths:
                    pairs |= {
                        length + other_length: (item, *single)
                        for other_length, single in singles.items()
                    }
                    if singles.setdefault(length, (item,)) != (item,):
                        duplicate_lengths.add(length)
            self._bundles = {0: ()}, singles, pairs
        return self._bundles[n_items]

    def exchange(self, outgoing: Sequence[int], incoming: Sequence[int]) -> None:
        self.items, self._bundles = [
            item for item in self.items if item not in outgoing
        ] + list(incoming), None
        self.room += sum(self._lengths[item] for item in outgoing) - sum(
            self._lengths[item] for item in incoming
        )


class _SwapCandidateIndex:
    """Index of underfull bins keyed by the (item count, total length) they can supply, most free space first."""

    def __init__(self, bins: list[_Bin], capacity: int):
        self._most_room = np.zeros((3, capacity + 1), np.int64)
        self._heaps = defaultdict(list)
        self._tickets = itertools.count()
        for bin_ in bins:
            self.post(bin_)

    def post(self, bin_: _Bin) -> None:
        if bin_.is_underfull:
            bin_.ticket = next(self._tickets)
            entry = (-bin_.room, bin_.ticket, bin_)
            for key in self._of(bin_):
                heapq.heappush(self._heaps[key], entry)
                self._most_room[key] = -self._heaps[key][0][0]

    def withdraw(self, bin_: _Bin) -> None:
        if bin_.ticket is not None:
            bin_.ticket = None
            for key in self._of(bin_):
                heap = self._heaps[key]
                while heap and heap[0][1] != heap[0][2].ticket:
                    heapq.heappop(heap)
                self._most_room[key] = -heap[0][0] if heap else 0

    def best_trade(
        self, target: _Bin
    ) -> tuple[tuple[int, ...], _Bin, tuple[int, ...]] | None:
        """Return the improving swap that fills `target` most, as (outgoing items, source bin, incoming items), or None.

        `target` must already be removed from the index. A swap increases the sum of squared loads if and only if the
        target ends up with less free space than the source currently has.
        """
        gaps, best_swap = np.arange(target.room), None
        for n_outgoing, n_incoming in SWAP_SIZES:
            for length, outgoing in target.bundles(n_outgoing).items():
                exact_fit = length + target.room
                is_improving = (
                    self._most_room[n_incoming, exact_fit : exact_fit - len(gaps) : -1]
                    > gaps
                )
                if is_improving[gap := int(is_improving.argmax())]:
                    source = self._heaps[n_incoming, exact_fit - gap][0][2]
                    gaps = gaps[:gap]
                    best_swap = (
                        outgoing,
                        source,
                        source.bundles(n_incoming)[exact_fit - gap],
                    )
                    if not gap:
                        return best_swap
        return best_swap

    @staticmethod
    def _of(bin_: _Bin) -> list[tuple[int, int]]:
        return [
            (n_items, length) for n_items in (1, 2) for length in bin_.bundles(n_items)
        ]
