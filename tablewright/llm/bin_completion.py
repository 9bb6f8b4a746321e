"""Bin packing for a single pool of items using bin completion (Korf, 2002).

The branch-and-bound search fills one bin at a time, starting from the largest remaining item. It
tries only undominated completions, fullest first, and backtracks once the accumulated waste rules
out improving on the incumbent. Incumbents come from best fit. Sets of sizes are stored as bitmasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Bin = tuple[int, ...]


class Packing(NamedTuple):
    """The packed bins and whether the bin count is proven optimal."""

    bins: list[Bin]
    is_optimal: bool


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def best_fit(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if free_space_mask >> size:
            free_space = size + _lowest_bit(free_space_mask >> size)
            target_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return list(map(tuple, bins))


def min_bins_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins needed.

    In bins with an item over half the capacity, space that no smaller item can use counts as waste.
    """
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carry += small_sizes.pop()
        waste += max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(sizes) + waste) // capacity)


class _UnpackedItems:
    """Multiset of unpacked items. Generators reserve the items they yield until resumed."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity, self.steps = capacity, max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.left = 0
        for size in sizes:
            self._add(size, 1)

    def _add(self, size: int, count: int) -> None:
        was_absent = not self.counts[size]
        self.counts[size] += count
        self.left += count
        if was_absent or not self.counts[size]:
            self.present ^= 1 << size

    def sizes(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def _subsets(self, total: int, count: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets of ``count`` items that sum to ``total``.

        Subsets of similarly sized items come first, to conserve small items.
        """
        self.steps -= 1
        if count == 0 or total == 0:
            if count == total:
                yield ()
            return
        size = -(-total // count)
        max_size = min(max_size, total - (count - 1) * _lowest_bit(self.present))
        while self.steps > 0 and (candidate_mask := self.present >> size):
            size += _lowest_bit(candidate_mask)
            if size > max_size:
                return
            for multiplicity in range(
                min(count, self.counts[size], total // size), 0, -1
            ):
                remainder = total - multiplicity * size
                if count - multiplicity == 1 and not self.counts[remainder]:
                    self.steps -= 1
                    continue
                self._add(size, -multiplicity)
                for subset in self._subsets(remainder, count - multiplicity, size - 1):
                    yield (size,) * multiplicity + subset
                self._add(size, multiplicity)
            size += 1

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace a subset no larger than itself."""
        size_mask = subset_sums = 0
        for size in completion:
            subset_sums |= (subset_sums | size_mask) << size
            size_mask |= 1 << size
        dominating_mask = subset_sums
        for slack in range(1, waste + 1):
            dominating_mask |= (subset_sums | size_mask | 1) << slack
        return bool(dominating_mask & self.present)

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, by ascending waste, then item count."""
        largest = self.present.bit_length() - 1
        self._add(largest, -1)
        free_space = self.capacity - largest
        candidate_mask = self.present & (2 << free_space) - 1
        if not candidate_mask:
            yield (largest,)
        else:
            min_size = _lowest_bit(candidate_mask)
            max_size = candidate_mask.bit_length() - 1
            for total in range(
                free_space, max(free_space - max_waste, max_size) - 1, -1
            ):
                for count in range(
                    -(-total // max_size), min(total // min_size, self.left) + 1
                ):
                    for completion in self._subsets(total, count, max_size):
                        if not self._is_dominated(completion, free_space - total):
                            yield (largest, *completion)
                if self.steps <= 0:
                    break
        self._add(largest, 1)


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Packing:
    """Pack positive sizes into bins. The result is optimal unless ``max_steps`` is reached first.

    The result is never worse than best fit, which is also used to complete the partial packing each
    time the number of remaining items drops by a quarter.
    """
    best, lower_bound = best_fit(sizes, capacity), min_bins_lower_bound(sizes, capacity)
    unpacked = _UnpackedItems(sizes, capacity, max_steps)
    total = sum(sizes)
    best_fit_threshold = len(sizes) * 3 // 4

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total

    path: list[Bin] = []
    stack = [(unpacked.completions(get_waste_budget()), 0)]
    while stack and len(best) > lower_bound and unpacked.steps > 0:
        unpacked.steps -= 1
        candidates, waste = stack[-1]
        del path[len(stack) - 1 :]
        next_bin = next(candidates, None)
        if next_bin is None:
            stack.pop()
            continue
        path.append(next_bin)
        waste += capacity - sum(next_bin)
        if waste <= get_waste_budget() and unpacked.left <= best_fit_threshold:
            best_fit_threshold = unpacked.left * 3 // 4
            best = min(best, path + best_fit(unpacked.sizes(), capacity), key=len)
        if waste <= get_waste_budget():
            stack.append((unpacked.completions(get_waste_budget() - waste), waste))
    return Packing(best, len(best) == lower_bound or unpacked.steps > 0)
