"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHE_BYTES = 2**17


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (slice(*bounds) for bounds in pairwise(find_run_offsets(values).tolist()))


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate string or binary values into one byte array. Values must be non-null."""
    n_bytes = pc.sum(pc.binary_length(values), min_count=0).as_py()
    return np.frombuffer(
        pa.concat_arrays([values]).buffers()[2] or b"", np.uint8, n_bytes
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Split a byte array at `bounds` without copying. The data must be smaller than 2 GiB."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def iter_slices_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of `texts` totalling at most `max_bytes`, excluding each slice's last text."""
    return iter_run_slices(
        sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    )


def iter_cache_sized_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield slices small enough for chained operations to stay in the CPU cache."""
    chunk_size = _CACHE_BYTES // values.itemsize
    return (
        slice(start, start + chunk_size) for start in range(0, len(values), chunk_size)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values in place. The mapping is bijective, so it never collides."""
    # Multipliers from the SplitMix64 generator.
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    return values
