"""A count-min sketch (Cormode and Muthukrishnan, 2005) for duplicate detection, capped at 2.

There are no false negatives: a key that occurs at least twice is always flagged as a duplicate.
"""

from collections.abc import Iterator

import numpy as np

from crosstally.llm.arrays import iter_run_slices, mix_bits

DEPTH = 3
# This many counters per key in each row gives a false positive rate of about 1%.
COUNTERS_PER_KEY = 4.0


def build_sparse_sketch(keys: np.ndarray) -> np.ndarray:
    """Build the sparse sketch sent between tasks: sorted keys, with at most two copies of each."""
    keys = np.sort(keys)
    return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])


def flag_probable_duplicates(keys: np.ndarray, counters_per_key: float) -> np.ndarray:
    """Return a boolean mask of the probable duplicates among uniformly distributed 32-bit keys.

    The sketch is sharded by the key's high byte. Shards are built and queried one at a time so that
    their counters stay in the CPU cache.
    """
    shard_ids = (keys >> 24).astype(np.uint8)
    order = np.argsort(shard_ids, kind="stable")
    is_duplicate = np.empty(len(keys), bool)
    for shard_slice in iter_run_slices(shard_ids.take(order)):
        shard_keys = keys.take(order[shard_slice])
        sketch = CountMinSketch(int(len(shard_keys) * counters_per_key))
        sketch.merge(shard_keys)
        is_duplicate[order[shard_slice]] = sketch.estimate(shard_keys) > 1
    return is_duplicate


class CountMinSketch:
    """`depth` rows of `width` counters that saturate at 2. A key hashes to one counter per row."""

    def __init__(self, width: int, depth: int = DEPTH):
        self.counters = np.zeros((depth, min(max(width, 1), 2**32)), np.uint8)

    def merge(self, keys: np.ndarray) -> None:
        """Add a sparse sketch, or any other array of keys, to the counters."""
        for row, indices in self._cells(keys):
            row[indices] = np.minimum(
                row.take(indices) + np.bincount(indices).take(indices), 2
            )

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as 0, 1 or 2, never less than min(true count, 2)."""
        return np.minimum.reduce(
            [row.take(indices) for row, indices in self._cells(keys)]
        )

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = keys.astype(np.uint64)
        for row in self.counters:
            yield row, ((mix_bits(hashes) >> 32) * len(row) >> 32).view(np.int64)
