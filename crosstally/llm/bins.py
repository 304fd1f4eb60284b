"""Vector bin packing using the dot-product heuristic (Panigrahy et al., 2011).

Bins are filled one at a time. Of the items that fit, the one whose demand vector has the largest
dot product with the remaining capacity is added next, with each dimension normalized by its limit.
A bin that is low on one resource therefore prefers items that mostly need the others.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np

Item = TypeVar("Item")


def pack_bins(
    items: Iterable[tuple[Item, Sequence[int]]], limits: Sequence[int], pool_size: int
) -> Iterator[list[Item]]:
    """Pack `(item, demands)` pairs into bins, considering up to `pool_size` candidates at a time.

    The pool is refilled before each bin, so `items` can be an unbounded stream. Ties go to the
    lowest slot index. Raises `ValueError` if an item does not fit in an empty bin.
    """
    items = iter(items)
    capacity = np.array(limits, float)
    # Free slots hold an over-capacity demand so that they are never selected.
    sentinel_demand = capacity + 1
    demands = np.tile(sentinel_demand[:, None], pool_size)
    pool = {}
    free_slots = list(reversed(range(pool_size)))
    while True:
        while free_slots and (entry := next(items, None)):
            slot = free_slots.pop()
            pool[slot], demands[:, slot] = entry
        if not pool:
            return
        remaining, bin_items = capacity.copy(), []
        while (fits := (demands <= remaining[:, None]).all(axis=0)).any():
            slot = int(np.where(fits, (remaining / capacity**2) @ demands, -1).argmax())
            bin_items.append(pool.pop(slot))
            remaining -= demands[:, slot]
            demands[:, slot] = sentinel_demand
            free_slots.append(slot)
        if not bin_items:
            raise ValueError(f"An item exceeds the limits {list(limits)}")
        yield bin_items
