"""Bin packing within a single partition, and a lower bound on the number of bins required."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

STAIR_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, placing items largest first in the fullest bin that fits. Ties keep input order."""
    order = np.argsort(-sizes, kind="stable")
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    assignments, num_bins = [], 0
    for size in sizes[order].tolist():
        idx = bisect_left(free_spaces, size)
        if idx == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        assignments.append(bin_id)
    bin_ids = np.empty(len(sizes), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins, using dual-feasible functions (Fekete and Schepers, 2001).

    Such a function rescales items so that any set that fits in a bin still fits; the total rescaled volume then
    bounds the bin count. Two families are evaluated: a staircase function with ``k`` steps, and a threshold function
    that drops items below a threshold and rounds up to full capacity those that leave less free space than it.
    """
    unique_sizes, counts = np.unique(np.asarray(sizes, np.int64), return_counts=True)
    bounds = [0]
    for k in range(1, STAIR_STEPS + 1):
        steps, remainder = np.divmod(unique_sizes * (k + 1), capacity)
        bounds.append(
            -(
                -(np.where(remainder == 0, unique_sizes * k, steps * capacity) @ counts)
                // (k * capacity)
            )
        )

    cum_volume, cum_count = (
        np.concatenate(([0], np.cumsum(values)))
        for values in (unique_sizes * counts, counts)
    )
    thresholds = np.append(unique_sizes[2 * unique_sizes <= capacity], 0)
    small_end = np.searchsorted(unique_sizes, thresholds)
    large_start = np.searchsorted(unique_sizes, capacity - thresholds, "right")
    medium_volume = cum_volume[large_start] - cum_volume[small_end]
    return int(
        max(
            *bounds,
            (len(sizes) - cum_count[large_start] - (-medium_volume // capacity)).max()
        )
    )
