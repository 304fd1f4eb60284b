"""Pack examples into training sequences subject to three limits.

Each sequence has a maximum number of tokens, segments (attention kernels take a fixed number) and
loss tokens (their logits consume memory). Each task tokenizes and packs its own rows as a stream,
so there is no shuffle and memory usage does not grow with the input.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, lit, substring, xxhash64

from crosstally.llm.arrays import iter_slices_by_bytes
from crosstally.llm.bins import pack_bins
from crosstally.llm.corpus import coalesce_empty
from crosstally.llm.tokens import Encoder

END_ID = 1
POOL_SIZE = 2048
BYTES_PER_ID = 4

_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset", "loss_tokens")
_SLICE_BYTES = 5 * 2**20
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be 1 or more")


class _Segment(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: bytes


def pack_sequences(
    examples: DataFrame,
    encoder: Encoder,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    end_id: int = END_ID,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack `examples` (`doc_id`, `text`) into rows of `sequence_id`, `ids` and `segments`.

    An example consists of the token ids of the optional `prompt` column, which are excluded from
    the loss, followed by its text tokens and `end_id`, which are included. It is split only if it
    does not fit in an empty sequence.

    `ids` holds unpadded little-endian uint32 values. Each segment records its `doc_id`, its `start`
    within the example's `doc_tokens` tokens, its `length`, its `offset` in the sequence, and
    `loss_tokens`, the number of trailing tokens that contribute to the loss.

    A null prompt or text is treated as empty, so every example contains at least `end_id`. All rows
    are packed, including duplicates and rows with null ids. Sequence ids are unique but not
    consecutive. Rows are sorted within each partition so task retries produce the same sequences.
    """
    get_encoder = encoder.share(examples.sparkSession)

    def iter_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[_Segment, tuple[int, ...]]]:
        for doc_id, prompt_ids, text_ids in _tokenize_batches(batches, get_encoder()):
            ids = np.concatenate([prompt_ids, text_ids, [end_id]]).astype("<u4")
            for start, end, loss_tokens in split_to_fit(
                len(ids), len(prompt_ids), limits
            ):
                segment = _Segment(
                    doc_id, start, len(ids), loss_tokens, ids[start:end].tobytes()
                )
                yield segment, (end - start, 1, loss_tokens)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_bins(iter_segments(batches), astuple(limits), pool_size)
        sequences = enumerate(bins, TaskContext.get().partitionId() << 32)
        while sequence_batch := dict(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield _to_record_batch(sequence_batch)

    input_df = examples.select(
        col("doc_id").cast("bigint"),
        (coalesce_empty(prompt) if prompt else lit("")).alias("prompt"),
        coalesce_empty("text").alias("text"),
    )
    segment_schema = ", ".join(f"{name}: bigint" for name in _SEGMENT_FIELDS)
    return input_df.sortWithinPartitions(
        xxhash64("doc_id"), "prompt", "text"
    ).mapInArrow(
        pack_partition,
        f"sequence_id bigint, ids binary, segments array<struct<{segment_schema}>>",
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its token `ids` and their checksum."""
    ids = substring(
        "ids", col("offset") * BYTES_PER_ID + 1, col("length") * BYTES_PER_ID
    )
    return sequences.select("sequence_id", "ids", inline("segments")).select(
        *("doc_id", "start", "length", crc32(ids).alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "loss_tokens", ids.alias("ids")),
    )


def split_to_fit(
    n_tokens: int, n_prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, end, loss_tokens)` for the fewest segments that each fit in a sequence."""
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt_tokens)
        end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end, max(end - loss_start, 0)
        start = end


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _SLICE_BYTES):
            doc_ids, prompts, texts = batch[row_slice].columns
            encoded = encoder.encode(pa.concat_arrays([prompts, texts]))
            # Arrow would otherwise retain the encoder's freed memory in every worker on the executor.
            pa.default_memory_pool().release_unused()
            ids = np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy())[1:-1]
            yield from zip(doc_ids.to_pylist(), ids, ids[len(prompts) :])


def _to_record_batch(sequences: dict[int, list[_Segment]]) -> pa.RecordBatch:
    def iter_segment_rows(segments: list[_Segment]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, loss_tokens, ids in segments:
            length = len(ids) // BYTES_PER_ID
            yield doc_id, start, length, doc_tokens, offset, loss_tokens
            offset += length

    segments_type = pa.list_(
        pa.struct([(name, pa.int64()) for name in _SEGMENT_FIELDS])
    )
    columns = {
        "sequence_id": list(sequences),
        "ids": [
            b"".join(segment.ids for segment in segments)
            for segments in sequences.values()
        ],
        "segments": pa.array(
            [list(iter_segment_rows(segments)) for segments in sequences.values()],
            segments_type,
        ),
    }
    return pa.record_batch(columns)
