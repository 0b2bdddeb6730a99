"""Bin completion (Korf 2002): branch and bound over whole bins, for one group of lengths.

Each step takes the largest remaining item and branches on the undominated completions of its bin,
fullest first. Branches that waste too much space to beat the incumbent are pruned. Best-fit
decreasing provides the initial incumbent, and the best packing found so far is returned when the
step budget is exhausted.

Items are represented as counts per length, and sets of lengths as bitsets.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress

Bin = tuple[int, ...]

# A deep search never backtracks to its earliest choices, so it is restarted several times with
# these fractions of the incumbent's leading bins held fixed.
_RETAINED_FRACTIONS = (0, 0.25, 0.5, 0.75)


def best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, longest first, in the fullest bin it fits."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return list(map(tuple, bins))


def _count_by_length(lengths: Iterable[int], capacity: int) -> list[int]:
    counts = [0] * (capacity + 1)
    for length in lengths:
        counts[length] += 1
    return counts


def waste_lower_bound(counts: Sequence[int]) -> int:
    """Return a lower bound on the waste in bins holding an item larger than half the capacity.

    Such items leave gaps, and gaps up to a given size can hold only items up to that size.
    """
    capacity = len(counts) - 1
    excess_space = 0
    waste = 0
    for gap in range(1, (capacity + 1) // 2):
        excess_space += gap * (counts[capacity - gap] - counts[gap])
        if excess_space > waste:
            waste = excess_space
    return waste


class _BinCompletionSearch:
    """Depth-first search that uses an explicit stack because its depth equals the bin count."""

    def __init__(
        self, incumbent: list[Bin], capacity: int, steps_per_item: float
    ) -> None:
        self.incumbent = incumbent
        self.capacity = capacity
        self.stock = _count_by_length(chain.from_iterable(incumbent), capacity)
        self.steps_left = steps_per_item * sum(self.stock)

    def run(self) -> list[Bin]:
        """Repack the incumbent's items into the fewest bins found within the step budget."""
        incumbent = self.incumbent
        total_length = sum(map(sum, self.incumbent))
        min_bins = -(-(total_length + waste_lower_bound(self.stock)) // self.capacity)
        path: list[Bin] = []
        branches, waste = [], 0
        while len(incumbent) > min_bins and self.steps_left > 0:
            waste_budget = (len(incumbent) - 1) * self.capacity - total_length - waste
            if len(branches) == len(path):
                branches.append(self._completions(waste_budget))
            completion = next(branches[-1], None)
            if completion and self.capacity - sum(completion) <= waste_budget:
                path.append(completion)
                waste += self._take(completion, 1)
                if len(path) * self.capacity - waste == total_length:
                    incumbent = list(path)
            elif path:
                branches.pop()
                waste -= self._take(path.pop(), -1)
            else:
                break
        return incumbent

    def _take(self, completion: Bin, count: int) -> int:
        """Consume a bin's items, or restore them if ``count`` is negative, and return its waste."""
        for length in completion:
            self.stock[length] -= count
        return self.capacity - sum(completion)

    def _completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield undominated bins that hold the largest item and waste at most ``waste_budget``."""
        self.steps_left -= 1
        remaining_lengths = list(compress(range(len(self.stock)), self.stock))
        if not remaining_lengths or waste_lower_bound(self.stock) > waste_budget:
            return
        largest = remaining_lengths[-1]
        free_space = self.capacity - largest
        available_counts = {
            length: n
            for length in remaining_lengths
            if length <= free_space and (n := self.stock[length] - (length == largest))
        }
        if free_space in available_counts:
            yield (largest, free_space)
            return
        items = [
            length
            for length, n in available_counts.items()
            for _ in range(min(n, free_space // length))
        ]
        reachable = _subset_sums(items, free_space)
        available_mask = sum(1 << length for length in available_counts)
        for target_sum in range(free_space, max(free_space - waste_budget, 0) - 1, -1):
            if reachable[-1] >> target_sum & 1:
                for subset in _subsets(items, reachable, target_sum):
                    self.steps_left -= 1
                    exhausted_mask = sum(
                        1 << n
                        for n in set(subset)
                        if subset.count(n) == available_counts[n]
                    )
                    if not _is_dominated(
                        subset, free_space - target_sum, available_mask - exhausted_mask
                    ):
                        yield (largest, *subset)
                    if self.steps_left <= 0:
                        return


def _subset_sums(items: Sequence[int], limit: int) -> list[int]:
    """Return a bitset of the subset sums up to ``limit`` for each prefix of ``items``."""
    sums, limit_mask = [1], (2 << limit) - 1
    for length in items:
        sums.append((sums[-1] | sums[-1] << length) & limit_mask)
    return sums


def _subsets(
    items: Sequence[int], reachable: Sequence[int], target_sum: int
) -> Iterator[Bin]:
    """Yield the distinct subsets that sum to ``target_sum``, skipping infeasible branches.

    ``items`` must be sorted in ascending order. Pairs are yielded first, starting with the most
    balanced, to save the short items for small gaps.
    """
    for i in range(
        bisect_left(items, (target_sum + 1) // 2), bisect_left(items, target_sum)
    ):
        j = bisect_left(items, target_sum - items[i], 0, i)
        if (
            j < i
            and items[j] + items[i] == target_sum
            and _ends_run(items, i, len(items))
        ):
            yield (items[i], items[j])
    stack: list[tuple[Bin, int, int, int]] = [((), target_sum, len(items), len(items))]
    while stack:
        subset, remaining, end, n_untried = stack.pop()
        if not remaining and len(subset) != 2:
            yield subset
        for i in reversed(range(bisect_right(items, remaining, 0, n_untried))):
            if reachable[i] >> (remaining - items[i]) & 1 and _ends_run(items, i, end):
                stack.append((subset, remaining, end, i))
                stack.append(((*subset, items[i]), remaining - items[i], i, i))
                break


def _ends_run(items: Sequence[int], index: int, end: int) -> bool:
    """Return whether this is the last item of its length before ``end``, to skip duplicates."""
    return index + 1 == end or items[index + 1] != items[index]


def _is_dominated(subset: Bin, gap: int, unused_mask: int) -> bool:
    """Return whether an item with a length in ``unused_mask`` could be added or replace shorter ones."""
    single_sums = multi_sums = 0
    for length in subset:
        multi_sums |= (multi_sums | single_sums) << length
        single_sums |= 1 << length
    all_sums = 1 | single_sums | multi_sums
    return bool(multi_sums & unused_mask) or any(
        all_sums << extra & unused_mask for extra in range(1, gap + 1)
    )


def pack_lengths(
    lengths: Sequence[int], capacity: int, steps_per_item: float
) -> list[Bin]:
    """Pack items of length 1 to ``capacity``, never using more bins than best-fit decreasing."""
    counts = _count_by_length(lengths, capacity)
    # A pair that fills a bin exactly dominates every other completion, so it needs no search.
    exact_pairs: list[Bin] = []
    for short in range(1, capacity // 2 + 1):
        long = capacity - short
        n_pairs = (
            min(counts[short], counts[long]) if short < long else counts[short] // 2
        )
        exact_pairs += [(long, short)] * n_pairs
        counts[short] -= n_pairs
        counts[long] -= n_pairs
    bins = best_fit(
        [length for length, n in enumerate(counts) for _ in range(n)], capacity
    )
    for fraction in _RETAINED_FRACTIONS:
        n_retained = int(fraction * len(bins))
        bins[n_retained:] = _BinCompletionSearch(
            bins[n_retained:], capacity, steps_per_item
        ).run()
    return min(exact_pairs + bins, best_fit(lengths, capacity), key=len)
