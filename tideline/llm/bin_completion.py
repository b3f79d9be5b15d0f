"""Bin completion: branch and bound over whole bins (Korf, "A new algorithm for optimal bin packing", 2002).

Each node takes the largest remaining item and branches on the undominated completions of its bin,
least waste first. Best fit decreasing provides the initial incumbent. A branch is pruned as soon as its waste
is too high to beat the incumbent. Sets of lengths and subset sums are stored as integer bitsets.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

Bin = tuple[int, ...]


def pack_lengths(lengths: Sequence[int], capacity: int, search_nodes: int) -> list[Bin]:
    """Pack all lengths, each between 1 and ``capacity``, into the fewest bins the search can find.

    The result is never worse than best fit decreasing, and is optimal unless the ``search_nodes`` budget
    runs out. Nodes on the first descent are free. Every other node counts against the budget, as does
    every dominated completion, because small items produce a combinatorial explosion of them.
    """
    best = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    total = sum(lengths)
    pool = ItemPool(lengths, search_nodes)
    path = []
    node = _SearchNode()
    waste = 0
    has_backtracked = False
    while len(best) > min_bins and pool.nodes_left >= 0:
        allowed_waste = (len(best) - 1) * capacity - total - waste
        if node.advance(
            pool, capacity, allowed_waste, path[-1].chosen if path else None
        ):
            pool.take(node.chosen)
            waste += capacity - sum(node.chosen)
            path.append(node)
            node = _SearchNode()
            if not pool.present:
                best = [step.chosen for step in path]
        elif path:
            node, has_backtracked = path.pop(), True
            pool.put(node.chosen)
            waste -= capacity - sum(node.chosen)
        else:
            break
        pool.nodes_left -= has_backtracked
    return best


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, largest first, to the fullest bin with enough remaining capacity."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_residual[residual - length].append(best_bin)
        residual_mask |= 1 << (residual - length)
    return [tuple(items) for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total length plus unavoidable waste in bins with large items."""
    sorted_lengths = sorted(lengths)
    waste = 0
    carry = 0
    small_index = 0
    for length in reversed(sorted_lengths):
        if 2 * length <= capacity:
            break
        residual = capacity - length
        while sorted_lengths[small_index] <= residual:
            carry = carry + sorted_lengths[small_index]
            small_index = small_index + 1
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sorted_lengths) + waste) // capacity)


class ItemPool:
    """Tracks the unpacked items and the remaining search node budget."""

    def __init__(self, lengths: Iterable[int], nodes_left: float = math.inf):
        self.nodes_left = nodes_left
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)

    def holds(self, items: Bin) -> bool:
        return all(
            self.counts[length] >= count for length, count in Counter(items).items()
        )

    def take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.present ^= 1 << length

    def put(self, items: Bin) -> None:
        for length in items:
            self.counts[length] += 1
            self.present |= 1 << length

    def completions(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``, fullest first.

        Ties are broken in favor of the bin whose smallest item is largest. This saves the
        small items, which are easiest to place, for the last bins.
        """
        if max_waste < 0:
            return
        largest = self.present.bit_length() - 1
        residual = capacity - largest
        if self.counts[residual] > (residual == largest):
            yield largest, residual
            return
        subset_sums = _SubsetSums(self._descending(residual, but_one=largest), residual)
        for waste in range(min(max_waste, residual) + 1):
            for subset in subset_sums.subsets(residual - waste):
                if not self._is_dominated((largest, *subset), waste):
                    yield largest, *subset
                    continue
                self.nodes_left -= 1
                if self.nodes_left < 0:
                    return

    def _descending(self, max_length: int, but_one: int) -> Iterator[tuple[int, int]]:
        remaining = self.present & ((2 << max_length) - 1)
        while remaining:
            length = remaining.bit_length() - 1
            remaining ^= 1 << length
            yield length, self.counts[length] - (length == but_one)

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added, or replace a smaller item or several with no larger sum."""
        excluded = self.present
        for length, count in Counter(items).items():
            if self.counts[length] == count:
                excluded ^= 1 << length
        single_sums = multi_sums = 0
        for length in items[1:]:
            single_sums, multi_sums = (
                single_sums | 1 << length,
                multi_sums | (single_sums | multi_sums) << length,
            )
        return bool(
            excluded
            & (
                _dilate_bits(multi_sums, waste + 1)
                | _dilate_bits((single_sums | 1) << 1, waste)
            )
        )


class _SubsetSums:
    """Enumerates subsets by sum. ``_reach[i]`` is a lazily built bitset of subset sums of the i largest lengths."""

    def __init__(self, descending_counts: Iterator[tuple[int, int]], limit: int):
        self._unseen = descending_counts
        self._limit = limit
        self._seen = []
        self._reach = [1]

    def subsets(self, total: int, top_n: int | None = None) -> Iterator[Bin]:
        """Yield the subsets that sum to ``total``, using only the ``top_n`` largest lengths if given."""
        if not total:
            yield ()
            return
        while top_n is None and not self._reach[-1] >> total & 1 and self._extend():
            pass
        index = bisect_left(self._reach, 1, key=lambda sums: sums >> total & 1) - 1
        while (
            (index < len(self._seen) or self._extend())
            if top_n is None
            else index < top_n
        ):
            length, count = self._seen[index]
            for copies in range(1, min(count, total // length) + 1):
                if self._reach[index] >> (total - copies * length) & 1:
                    for larger_items in self.subsets(total - copies * length, index):
                        yield *larger_items, *[length] * copies
            index += 1

    def _extend(self) -> bool:
        length, count = next(self._unseen, (0, 0))
        if length:
            sums = self._reach[-1]
            for _ in range(min(count, self._limit // length)):
                sums |= sums << length
            self._seen.append((length, count))
            self._reach.append(sums & ((2 << self._limit) - 1))
        return bool(length)


@dataclass
class _SearchNode:
    """A bin on the search path. Alternative completions are kept in memory only after the search backtracks to it."""

    chosen: Bin | None = None
    others: Iterator[Bin] | None = None

    def advance(
        self, pool: ItemPool, capacity: int, max_waste: int, previous_bin: Bin | None
    ) -> bool:
        """Select the next completion within ``max_waste``, trying a repeat of ``previous_bin`` first."""
        if first := self.chosen:
            self.others = self.others or (
                other
                for other in pool.completions(capacity, max_waste)
                if other != first
            )
            self.chosen = next(self.others, None)
        elif (
            previous_bin
            and pool.holds(previous_bin)
            and capacity - sum(previous_bin) <= max_waste
        ):
            self.chosen = previous_bin
        else:
            self.chosen = next(pool.completions(capacity, max_waste), None)
        return bool(self.chosen) and capacity - sum(self.chosen) <= max_waste


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` set bits, extending toward the most significant bit."""
    run_length = 1
    while run_length < width:
        shift = min(run_length, width - run_length)
        bits = bits | bits << shift
        run_length = run_length + shift
    return bits if width else 0
