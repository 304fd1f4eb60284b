"""Exact membership testing with a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first level stores the listed keys. The second stores the first level's false positives
(unlisted keys), the third stores the second's (listed keys), and so on until a level has no false
positives. Lookups are exact for every key in the universe the cascade was built from.

Spark builds the bitmaps, and a lookup is a column expression that needs no join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    explode,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from crosstally.sources.scratch import materialize

MAX_BYTES = 16 * 2**20
ERROR_RATE = 1 / 64

# Size of each bitmap returned by `bitmap_construct_agg`.
_BITMAP_BYTES = 4096


class CascadeTooLargeError(ValueError):
    """Raised when the cascade would be too large to broadcast to the executors."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets `n_hashes` bits per key. Different seeds give independent hashes."""

    bitmap: bytes
    n_hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_bytes: int, n_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the `key` column. Only the bitmap is collected to the driver."""
        bits = keys.select(
            explode(_hash_to_bit_positions(col("key"), n_bytes, n_hashes, seed)).alias(
                "bit"
            )
        )
        bucket = floor(col("bit") / (8 * _BITMAP_BYTES))
        position = col("bit")
        buckets = bits.groupBy(bucket).agg(
            bitmap_construct_agg(position % (8 * _BITMAP_BYTES))
        )
        bitmap = bytearray(n_bytes)
        for bucket_id, bucket_bitmap in buckets.collect():
            bitmap[bucket_id * _BITMAP_BYTES : (bucket_id + 1) * _BITMAP_BYTES] = (
                bucket_bitmap
            )
        return cls(bytes(bitmap[:n_bytes]), n_hashes, seed)

    @classmethod
    def of_any_size(cls, keys: DataFrame, max_bytes: int = MAX_BYTES) -> "BloomFilter":
        """Build a filter with one byte per key. Past the `max_bytes` cap, false positives rise."""
        return cls.of(keys, min(keys.count() + 1, max_bytes), n_hashes=3, seed=0)

    def admits(self, key: Column) -> Column:
        """Test whether the filter might contain the key. There are no false negatives."""

        def is_bit_set(bit: Column) -> Column:
            byte = substring(lit(self.bitmap), shiftright(bit, 3).cast("int") + 1, 1)
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return forall(
            _hash_to_bit_positions(key, len(self.bitmap), self.n_hashes, self.seed),
            is_bit_set,
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """A sequence of Bloom filters, each storing the previous level's false positives."""

    levels: Sequence[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Test if a key in the universe is listed: it matches an odd number of leading levels."""
        is_listed = lit(False)
        for level in reversed(self.levels):
            is_listed = level.admits(key) & ~is_listed
        return is_listed


def build_cascade(
    universe: DataFrame, error_rate: float = ERROR_RATE, max_bytes: int = MAX_BYTES
) -> BloomFilterCascade:
    """Build a cascade from a universe of distinct, non-null `key`s with an `is_listed` flag.

    Raises `CascadeTooLargeError` before building a level that would exceed `max_bytes` in total.
    """
    if not 0 < error_rate < 1:
        raise ValueError("The error rate must lie between 0 and 1")
    members = universe.filter("is_listed").select("key")
    non_members = universe.filter(~col("is_listed")).select("key")
    levels, n_non_members = [], non_members.count()
    while n_members := members.count():
        # With many non-members, lower the false positive rate so the next level is no larger.
        n_hashes = ceil(log2(max(1 / error_rate, n_non_members / n_members)))
        n_bytes = ceil(n_members * n_hashes / log(2) / 8)
        if n_bytes + sum(len(level.bitmap) for level in levels) > max_bytes:
            raise CascadeTooLargeError(f"The cascade needs more than {max_bytes} bytes")
        levels.append(BloomFilter.of(members, n_bytes, n_hashes, seed=len(levels)))
        false_positives = materialize(non_members.filter(levels[-1].admits(col("key"))))
        members, non_members, n_non_members = false_positives, members, n_members
    return BloomFilterCascade(levels)


def _hash_to_bit_positions(
    key: Column, n_bytes: int, n_hashes: int, seed: int
) -> Column:
    hash_indices = sequence(lit(1), lit(n_hashes))
    return transform(
        hash_indices, lambda i: pmod(xxhash64(lit(seed), i, key), 8 * n_bytes)
    )
