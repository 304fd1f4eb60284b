"""Passage-level deduplication with a count-min sketch prefilter.

Documents are hash-partitioned into blocks, and word windows into shards. Blocks and shards then
exchange packed arrays:

1. Each block sends each shard its part of the block's sketch: four bytes of a cheap hash per
   window. The shard merges the parts and flags probable duplicate keys. The sketch is fully
   distributed, so it scales with the corpus and is equally selective at any size.
2. Each block computes full 128-bit digests for the candidate windows only, and sends each digest
   with its first occurrence. The shard groups by digest and reports every occurrence except the
   globally first one.
3. Each block removes the words in the duplicate windows.

Texts are shuffled once, and all three steps reuse that shuffle. A block sends each distinct window
at most twice, so even a passage that dominates the corpus does not skew its shard.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod

from crosstally.llm.arrays import iter_cache_sized_slices
from crosstally.llm.corpus import coalesce_empty, get_shuffle_partitions
from crosstally.llm.count_min import (
    COUNTERS_PER_KEY,
    flag_probable_duplicates,
    build_sparse_sketch,
)
from crosstally.llm.messages import (
    MESSAGE_SCHEMA,
    get_group_number,
    receive,
    receive_flags,
    send,
    send_flags,
)
from crosstally.llm.windows import DocumentBlock

WINDOW_WORDS = 20
BLOCK_BYTES = 8 * 2**20

# Shards hold no text, so each can fit the windows of several blocks. This means fewer messages.
_BLOCKS_PER_SHARD = 3
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, length: bigint>>, text string"
)
_KEY = _WINDOW = np.dtype("<u4")
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("window", _WINDOW), ("doc_id", "<i8")]
)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    counters_per_key: float = COUNTERS_PER_KEY,
) -> DataFrame:
    """Remove every word window that duplicates an earlier one in `documents` (`doc_id`, `text`).

    Occurrences are ordered by document id, then by position. Duplicates are detected on the
    original input, not on the text left after removal. For each row, returns `doc_id`, `n_words`,
    `n_removed`, the `removed` spans (`start` and `length` in words), and the `text` without those
    words and their trailing whitespace.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Null ids sort
    last. Ties between rows with the same id are broken arbitrarily, so one copy of a duplicated
    row keeps its words.

    A task needs memory of about 20 times `block_bytes`, or 20 times its longest text. For a large
    corpus, raise `block_bytes` as far as memory allows. The sketch size affects only performance,
    not the result.
    """
    if window_words < 1:
        raise ValueError("A window has one word at least")
    texts = documents.select(
        col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts)
    n_blocks = n_partitions * (n_bytes // (n_partitions * block_bytes) + 1)
    n_shards = n_partitions * (
        n_bytes // (n_partitions * block_bytes * _BLOCKS_PER_SHARD) + 1
    )
    stages = _DedupStages(window_words, n_shards, counters_per_key)

    def group_by_number(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "number").groupBy("number")

    def group_into_blocks() -> GroupedData:
        # Fresh aliases let Spark disambiguate the three references to `texts`.
        columns = [col(name).alias(name) for name in texts.columns]
        return group_by_number(
            texts.select(*columns, pmod(F.hash("*"), n_blocks).alias("number"))
        )

    def apply_per_shard(stage: Callable, messages: DataFrame) -> DataFrame:
        return group_by_number(messages).applyInArrow(
            lambda inbox: stage(inbox), MESSAGE_SCHEMA
        )

    def apply_per_block(stage: Callable, messages: DataFrame, schema: str) -> DataFrame:
        cogrouped = group_into_blocks().cogroup(group_by_number(messages))
        return cogrouped.applyInArrow(lambda rows, inbox: stage(rows, inbox), schema)

    sketches = group_into_blocks().applyInArrow(
        lambda rows: stages.sketch(rows), MESSAGE_SCHEMA
    )
    candidates = apply_per_shard(stages.estimate, sketches)
    occurrences = apply_per_block(
        stages.report, candidates, f"{MESSAGE_SCHEMA}, is_settled boolean"
    )
    return apply_per_block(
        stages.remove, apply_per_shard(stages.group, occurrences), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DedupStages:
    """Alternating block and shard stages. Each call gets one group's rows, tagged with its number."""

    window_words: int
    n_shards: int
    counters_per_key: float

    def sketch(self, documents: pa.Table) -> pa.Table:
        addresses = build_sparse_sketch(
            self._addresses(DocumentBlock(documents, self.window_words))
        )
        return send(documents, addresses >> 32, addresses.astype(_KEY))

    def estimate(self, inbox: pa.Table) -> pa.Table:
        senders, keys = receive(inbox, _KEY)
        return send_flags(
            inbox, senders, flag_probable_duplicates(keys, self.counters_per_key)
        )

    def report(self, documents: pa.Table, inbox: pa.Table) -> pa.Table:
        block = DocumentBlock(documents, self.window_words)
        addresses = self._addresses(block)
        sent_addresses = build_sparse_sketch(addresses)
        windows = _find_candidate_indices(
            sent_addresses.compress(receive_flags(inbox, sent_addresses >> 32)),
            addresses,
        )
        doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        window_doc_ids = doc_ids[block.owners(windows)]
        occurrences = np.rec.fromarrays(
            [*block.digests(windows), windows, window_doc_ids], _OCCURRENCE_DTYPE
        )

        # Occurrences compress better when ordered by window than by digest.
        is_first = _is_first_occurrence(occurrences)
        first_indices = np.flatnonzero(is_first)
        duplicate_windows = occurrences["window"][~is_first]
        by_shard = np.sort(
            self._shards(occurrences["high"][first_indices]) << 32
            | first_indices.astype(_WINDOW)
        )
        unresolved = send(
            documents, by_shard >> 32, occurrences.take(by_shard.astype(_WINDOW))
        )
        # Duplicates within the block are already resolved. The same-numbered shard echoes them back.
        resolved = send(
            documents,
            np.full(len(duplicate_windows), get_group_number(documents)),
            duplicate_windows,
        )
        is_resolved = np.repeat([False, True], [len(unresolved), len(resolved)])
        return pa.concat_tables([unresolved, resolved]).append_column(
            "is_settled", [is_resolved]
        )

    def group(self, inbox: pa.Table) -> pa.Table:
        senders, occurrences = receive(
            inbox.filter(pc.invert(inbox["is_settled"])), _OCCURRENCE_DTYPE
        )
        is_duplicate = ~_is_first_occurrence(occurrences)
        replies = send(
            inbox, senders[is_duplicate], occurrences["window"][is_duplicate]
        )
        resolved = inbox.filter(inbox["is_settled"]).select(replies.column_names)
        return pa.concat_tables([replies, resolved.cast(replies.schema)])

    def remove(self, documents: pa.Table, inbox: pa.Table) -> pa.Table:
        return DocumentBlock(documents, self.window_words).without(
            receive(inbox, _WINDOW)[1]
        )

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.n_shards >> 32

    def _addresses(self, block: DocumentBlock) -> np.ndarray:
        """Pack each window's shard number (high 32 bits) and sketch key (low 32 bits)."""
        hashes = block.rough_hashes()
        for chunk in iter_cache_sized_slices(hashes):
            hashes[chunk] = self._shards(hashes[chunk]) << 32 | hashes[chunk].astype(
                _KEY
            )
        return hashes


def _find_candidate_indices(
    candidates: np.ndarray, addresses: np.ndarray
) -> np.ndarray:
    """Return the indices of `candidates` in `addresses`, prefiltering on their low bits."""
    mask = 2 ** (8 * len(candidates)).bit_length() - 1
    is_occupied = np.zeros(mask + 1, bool)
    is_occupied[candidates.view(np.int64) & mask] = True
    indices = np.flatnonzero(is_occupied.take(addresses.view(np.int64) & mask))
    return indices.compress(pd.Index(addresses[indices]).isin(candidates))


def _is_first_occurrence(occurrences: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each digest. Input must be in position order per document."""
    high, low, doc_ids = (
        occurrences[name].copy() for name in ("high", "low", "doc_id")
    )
    # Sorting by the high 64 bits groups equal digests, unless distinct digests collide on them.
    order = np.argsort(high)
    high, low = high.take(order), low.take(order)
    if ((high[1:] == high[:-1]) & (low[1:] != low[:-1])).any():
        full_digest_order = np.lexsort([low, high])
        order = order[full_digest_order]
        low = low[full_digest_order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1

    def is_group_min(values: np.ndarray) -> np.ndarray:
        group_mins = values[group_starts]
        np.minimum.at(group_mins, group_ids, values)
        return values == group_mins.take(group_ids)

    is_first = np.empty(len(order), bool)
    is_first[order] = is_group_min(
        np.where(is_group_min(doc_ids.take(order)), order, len(order))
    )
    return is_first
