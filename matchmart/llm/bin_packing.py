"""Per-partition bin packing using best-fit decreasing, with lower bounds that can prove a packing optimal."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset in that bin. Ties keep input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: defaultdict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index == len(free_capacities):
            bin_id, free_capacity = item, capacity
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_capacity
        if remaining := free_capacity - length:
            if not bins_by_free_capacity[remaining]:
                insort(free_capacities, remaining)
            bins_by_free_capacity[remaining].append(bin_id)
    return bin_ids, offsets


def lower_bound(counts: np.ndarray) -> int:
    """Compute a lower bound on the number of bins.

    `counts[n]` is the number of items of length n, and the last index is the bin capacity.

    A dual-feasible function maps lengths to weights so that items that fit in a bin never outweigh a full bin. This
    tries the functions of Fekete and Schepers (2001): the identity and rounding down to multiples of 1/k, each after
    dropping items shorter than a threshold and counting those longer than capacity minus that threshold as full bins.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    weight_functions = [lengths]
    for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotients, remainders = np.divmod((k + 1) * lengths, capacity)
        weight_functions.append(
            np.where(remainders == 0, k * lengths, quotients * capacity)
        )

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_item_counts = counts.sum() - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for weights in weight_functions:
        cumulative_weights = np.cumsum(counts * weights)
        medium_item_weights = (
            cumulative_weights[capacity - thresholds]
            - cumulative_weights[thresholds - 1]
        )
        bound = max(
            bound,
            int((large_item_counts - (-medium_item_weights // weights[-1])).max()),
        )
    return bound
