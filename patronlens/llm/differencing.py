"""Balanced partitioning of lengths into windows by multiway differencing (Karmarkar-Karp, 1982)."""

import heapq
from math import ceil

import numpy as np

# A window is packed into one integer: its load in the high bits, an item's index in these low bits.
_INDEX_BITS = 32
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def partition_by_differencing(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Return the zero-based window index assigned to each length.

    Every length starts as its own partial partition. The two with the greatest imbalance are
    merged repeatedly, pairing the most loaded window of one with the least loaded of the other. A
    partition stores only its non-empty windows, in ascending order of load.
    """
    parent = list(range(len(lengths)))
    heap = [
        (-size, item, [size << _INDEX_BITS | item])
        for item, size in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(len(first) + len(second) - num_windows, 0)
        for i, window in enumerate(reversed(second[:overlap])):
            parent[window & _INDEX_MASK] = first[i] & _INDEX_MASK
            first[i] += window & ~_INDEX_MASK
        first += second[overlap:]
        first.sort()
        min_load = first[0] >> _INDEX_BITS if len(first) == num_windows else 0
        heapq.heappush(
            heap, (min_load - (first[-1] >> _INDEX_BITS), partition_id, first)
        )

    root = np.array(parent, np.int64)
    while (root != root[root]).any():
        root = root[root]
    return np.unique(root, return_inverse=True)[1]


def fit(lengths: np.ndarray, capacity: int, max_windows: int) -> np.ndarray:
    """Balance lengths over the minimum number of windows, adding more until none overflows.

    Windows can still exceed ``capacity`` only if avoiding that takes more than ``max_windows``.
    """
    num_windows = ceil(lengths.sum() / capacity)
    while True:
        assignments = partition_by_differencing(lengths, num_windows)
        overflow = np.maximum(np.bincount(assignments, lengths) - capacity, 0).sum()
        if not overflow or num_windows >= max_windows:
            return assignments
        num_windows = min(num_windows + ceil(overflow / capacity), max_windows)
