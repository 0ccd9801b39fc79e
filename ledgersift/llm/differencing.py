"""Multiway number partitioning with the Karmarkar-Karp largest differencing method."""

import heapq
from collections.abc import Sequence

# A window's load (total item size) and the indices of its items.
Window = tuple[int, list[int]]


def balance_windows(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Distribute positive ``sizes`` evenly across at most ``n_windows`` windows.

    Each size starts as a partial partition with one non-empty window. The two partitions with the
    largest difference between maximum and minimum load are merged repeatedly until one remains,
    pairing the most loaded windows with the least loaded so that the imbalances cancel. Empty
    windows are not stored.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        n_pairs = max(len(windows) + len(other_windows) - n_windows, 0)
        least_loaded = [heapq.heappop(windows) for _ in range(n_pairs)]
        max_load = max(max_load, other_max_load)
        for load, items in sorted(other_windows):
            if least_loaded:
                paired_load, paired_items = least_loaded.pop()
                load = load + paired_load
                items = paired_items + items
            max_load = max(max_load, load)
            heapq.heappush(windows, (load, items))
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, windows)
        )
    return partitions[0][3] if partitions else []


def find_overflow_splits(
    sizes: Sequence[int], n_windows: int, capacity: int
) -> list[tuple[int, int]]:
    """Run a trial balancing of ``sizes`` and suggest an item to split in each overflowing window.

    Returns ``(item index, overflow)`` pairs. The smallest item larger than the overflow is chosen,
    because splitting it gives the next balancing pass small parts to even out the loads with.
    """
    splits = []
    for load, items in balance_windows(sizes, n_windows):
        overflow = load - capacity
        if overflow > 0 and (
            candidates := [item for item in items if sizes[item] > overflow]
        ):
            splits.append((min(candidates, key=sizes.__getitem__), overflow))
    return splits


def fit_windows(
    sizes: Sequence[int], capacity: int, min_windows: int = 0
) -> list[Window]:
    """Balance ``sizes`` across as few windows as possible without exceeding ``capacity``.

    The window count starts at the larger of its lower bound and ``min_windows``. Exponential
    search finds a count with no overflow, then binary search narrows the last step.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")

    def try_pack(n_windows: int) -> list[Window] | None:
        windows = balance_windows(sizes, n_windows)
        return windows if all(load <= capacity for load, _ in windows) else None

    low = max(-(-sum(sizes) // capacity), min_windows) - 1
    step = 1
    while (best := try_pack(low + step)) is None:
        low, step = low + step, 2 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        if (windows := try_pack(mid)) is None:
            low = mid
        else:
            high, best = mid, windows
    return best
