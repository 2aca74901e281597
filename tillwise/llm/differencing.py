"""Multiway number partitioning using the largest differencing method (Karmarkar and Karp 1982)."""

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

# A window's total load and its item indices.
Window = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most `n_windows` windows of near-equal load, sorted by descending load.

    Each item starts in its own partial partition, with all other windows empty. The two partitions with the largest
    spread between maximum and minimum load are merged repeatedly, pairing the heaviest windows of one with the lightest
    of the other so that their imbalances cancel. Empty windows are not stored.
    """
    partitions = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, windows = heapq.heappop(partitions)
        merged = _merge_partitions(windows, partitions[0][2], n_windows)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == n_windows else 0)
        heapq.heapreplace(partitions, (-spread, partition_id, merged))
    return partitions[0][2] if partitions else []


def _merge_partitions(
    left: list[Window], right: list[Window], n_windows: int
) -> list[Window]:
    """Merge two partitions, mutating both inputs. Windows paired with an empty window are unchanged."""
    for index in range(n_windows - len(right), len(left)):
        (load, items), (other_load, other_items) = left[index], right.pop()
        if len(items) < len(other_items):
            items, other_items = other_items, items
        items += other_items
        left[index] = (load + other_load, items)
    left += right
    left.sort(key=itemgetter(0), reverse=True)
    return left


def pack_windows(
    sizes: Sequence[int], capacity: int, most_windows: int
) -> list[list[int]] | None:
    """Return the item indices for each window, or None if packing takes more than `most_windows` windows.

    The window count starts at a lower bound and is scaled by the ratio of maximum load to capacity until all windows fit.
    """
    n_windows = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    while n_windows <= most_windows:
        windows = partition_balanced(sizes, n_windows)
        if all(load <= capacity for load, _ in windows):
            return [items for _, items in windows]
        n_windows = math.ceil(n_windows * windows[0][0] / capacity)
    return None
