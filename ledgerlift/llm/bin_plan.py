"""Bin packing on a histogram of sizes: dominance reduction first, then best fit decreasing.

Items of equal size are interchangeable, so both steps process identical bins as a group. Time and
memory depend only on the capacity, not on the number of items. The reduction follows
Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """``count`` identical bins, whose ``content`` is given as (item size, quantity) pairs."""

    count: int
    content: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns packing ``histogram[size]`` items of each size from 1 to ``capacity``."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    fixed_patterns = fix_dominant_sets(remaining)
    return fixed_patterns + best_fit_decreasing(remaining)


def fix_dominant_sets(remaining: np.ndarray) -> list[BinPattern]:
    """Return dominant bins of up to three items, subtracting them from ``remaining`` in place.

    These bins are part of some optimal packing. A set stays dominant as items are removed, so it
    is fixed as many times as it can be formed. This can make other sets dominant, so the pass
    repeats until none is found.
    """
    fixed_patterns: list[BinPattern] = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[size]
                and (partners := _find_dominant_partners(remaining, size)) is not None
            ):
                content = Counter([size, *partners])
                count = min(
                    int(remaining[item]) // quantity
                    for item, quantity in content.items()
                )
                for item, quantity in content.items():
                    remaining[item] -= count * quantity
                fixed_patterns.append(BinPattern(count, tuple(content.items())))
                changed = True
    return fixed_patterns


def _find_dominant_partners(remaining: np.ndarray, size: int) -> list[int] | None:
    """Return a dominant set of up to two items to pack with an item of ``size``, or None.

    The partners dominate another set if it can be partitioned into subsets that each fit in place
    of one partner, because swapping them then never makes a packing worse.
    """
    free_space = len(remaining) - 1 - size
    available = np.minimum(
        remaining[: free_space + 1] - (np.arange(free_space + 1) == size), 3
    )
    items = np.repeat(np.arange(free_space + 1), available)
    if not len(items):
        return []
    largest = int(items[-1])
    if largest == free_space:
        return [largest]
    if len(items) >= 3 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Another pair is undominated only if both its items are larger than
    # the second partner and their sum is larger than the first.
    second = int(items[:-1][items[:-1] <= free_space - largest].max(initial=0))
    candidates = items[items > second]
    pair_idx = np.searchsorted(candidates, free_space - candidates, "right") - 1
    has_pair = pair_idx > np.arange(len(candidates))
    if np.any(candidates[has_pair] + candidates[pair_idx[has_pair]] > largest):
        return None
    return [largest, second] if second else [largest]


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Pack each item, largest first, into the fullest bin it fits, opening a new bin if needed."""
    capacity = len(counts) - 1
    bin_groups = [(capacity, BinPattern(int(counts.sum()), ()))]

    def get_free_space(group: tuple[int, BinPattern]) -> int:
        return group[0]

    for size in np.flatnonzero(counts)[::-1].tolist():
        n_unpacked = int(counts[size])
        while n_unpacked:
            free_space, bins = bin_groups.pop(
                bisect_left(bin_groups, size, key=get_free_space)
            )
            # The chosen bin remains the best fit as long as another item of this size fits.
            quantity = min(free_space // size, n_unpacked)
            n_filled = min(bins.count, n_unpacked // quantity)
            n_unpacked -= n_filled * quantity
            updated_bins = BinPattern(n_filled, (*bins.content, (size, quantity)))
            insort(
                bin_groups,
                (free_space - quantity * size, updated_bins),
                key=get_free_space,
            )
            if n_filled < bins.count:
                insort(
                    bin_groups,
                    (free_space, bins._replace(count=bins.count - n_filled)),
                    key=get_free_space,
                )
    return [bins for _, bins in bin_groups if bins.content]
