"""Document fingerprinting using content-defined chunking.

A rolling gear hash of the last 16 bytes determines chunk boundaries, so an insertion moves only
nearby boundaries. Chunking is normalised (Xia et al., "FastCDC", 2016): a boundary is less likely
before the target size and more likely after it, which keeps chunks close to that size.

A fingerprint is the sorted set of a text's chunks, each encoded as one integer: a 47-bit digest in
the high bits and the byte length in the low 16. Shared chunks, weighted by length, measure how much
of one text is contained in another. Fingerprinting does not require a shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from crosstally.functions.columns import ColumnOrName, as_column
from crosstally.llm.arrays import sizes_to_offsets, iter_slices_by_bytes
from crosstally.llm.corpus import coalesce_empty
from crosstally.llm.expressions import array_sum

_HASH_BITS = 16
_LENGTH_BITS = 16
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker, with sizes in UTF-8 bytes.

    Only a text's last chunk can be shorter than `min_bytes`. Compared with unnormalised chunking,
    boundaries are `2 ** normalisation` times less likely before `normal_bytes`, and more likely by
    the same factor after it.
    """

    min_bytes: int = 16
    normal_bytes: int = 48
    max_bytes: int = 256
    normalisation: int = 1

    def __post_init__(self):
        sizes = [
            _HASH_BITS,
            self.min_bytes,
            self.normal_bytes,
            self.max_bytes,
            2**_LENGTH_BITS - 1,
        ]
        if sizes != sorted(sizes):
            raise ValueError(
                "Chunk sizes must ascend, from 16 bytes at least to 65,535 at most"
            )

    def chunk_ends(self, data: bytes, text_ends: list[int]) -> list[int]:
        """Return the end offset of each chunk in a buffer of concatenated texts."""
        hashes = compute_gear_hashes(data)
        base_threshold = 2**_HASH_BITS // self.normal_bytes
        strict_boundaries, loose_boundaries = (
            [
                *(np.flatnonzero(hashes < threshold) + 1).tolist(),
                len(data) + self.max_bytes,
            ]
            for threshold in (
                base_threshold >> self.normalisation,
                base_threshold << self.normalisation,
            )
        )
        ends, end = [], 0
        for text_end in text_ends:
            while end < text_end:
                strict_end = strict_boundaries[
                    bisect_left(strict_boundaries, end + self.min_bytes)
                ]
                loose_end = loose_boundaries[
                    bisect_left(loose_boundaries, end + self.normal_bytes)
                ]
                end = min(strict_end, loose_end, end + self.max_bytes, text_end)
                ends.append(end)
        return ends

    def chunk_codes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's chunks in order, packed as digest (high bits) and length (low bits)."""
        for batch_slice in iter_slices_by_bytes(texts, _SLICE_BYTES):
            encoded = texts[batch_slice].cast(pa.large_binary()).to_pylist()
            data, text_ends = (
                b"".join(encoded),
                sizes_to_offsets(list(map(len, encoded)))[1:],
            )
            ends = self.chunk_ends(data, text_ends.tolist())
            digests = [
                xxh3_64_intdigest(data[start:end])
                for start, end in zip([0, *ends], ends)
            ]
            codes = (np.array(digests, np.uint64) >> _LENGTH_BITS + 1).astype(np.int64)
            codes = codes << _LENGTH_BITS | np.diff([0, *ends])
            yield from np.split(codes, np.searchsorted(ends, text_ends[:-1], "right"))


def build_gear_table() -> np.ndarray:
    """Build the gear lookup table: a deterministic pseudo-random number for each byte value."""
    return np.array(
        [xxh3_64_intdigest(bytes([value])) >> 48 for value in range(256)], np.uint16
    )


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 16-bit hash `2 * hash + gear[byte]` at every byte, in four doubling steps."""
    hashes = build_gear_table().take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def fingerprint(text: ColumnOrName, chunker: Chunker = Chunker()) -> Column:
    """Fingerprint a whole text of any length. Null or empty text gives an empty fingerprint."""

    @arrow_udf("array<bigint>")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(np.unique, chunker.chunk_codes(texts)), pa.list_(pa.int64())
        )

    return compute_fingerprints(coalesce_empty(text))


def compute_chunk_spans(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Split `documents` (`doc_id`, `text`) into one row per chunk.

    `start` and `length` are in bytes, and `chunk` is the code used in fingerprints. Null and empty
    texts produce no rows. Each input row is chunked independently, regardless of its id.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes_by_text = list(chunker.chunk_codes(batch["text"]))
            row_indices = np.repeat(
                np.arange(len(codes_by_text)), list(map(len, codes_by_text))
            )
            starts = np.concatenate(
                [
                    sizes_to_offsets(codes % 2**_LENGTH_BITS)[:-1]
                    for codes in codes_by_text
                ]
            )
            codes = np.concatenate(codes_by_text)
            columns = [
                batch["doc_id"].take(row_indices),
                starts,
                codes % 2**_LENGTH_BITS,
                codes,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "length", "chunk"])

    texts = documents.select(
        col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id bigint, start bigint, length bigint, chunk bigint"
    )


def containment_score(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the length-weighted fraction (0 to 1) of `query` chunks that are also in `reference`.

    An empty `query` fingerprint scores 1 against an empty `reference` and 0 against any other.
    """

    def sum_lengths(chunks: Column) -> Column:
        return array_sum(chunks, lambda chunk: chunk.bitwiseAND(2**_LENGTH_BITS - 1))

    score = try_divide(
        sum_lengths(array_intersect(query, reference)), sum_lengths(as_column(query))
    )
    return coalesce(score, (size(reference) == 0).cast("double"))


def format_fingerprint(chunks: ColumnOrName) -> Column:
    """Format a fingerprint as space-separated hexadecimal numbers."""
    return concat_ws(" ", transform(chunks, lambda chunk: F.hex(chunk)))
