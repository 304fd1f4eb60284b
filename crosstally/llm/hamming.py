"""Link fingerprints within a Hamming distance by probing buckets and verifying the candidates.

Each fingerprint is indexed in one bucket per bit partition, and probes the buckets within its own
thresholds. Skewed buckets are split into tiles, so no task holds more than about twice `tile_size`
of a bucket's fingerprints at once and no comparison is missed. Each tile emits a spanning forest of
its matches, so a dense cluster produces about as many edges as it has members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crosstally.llm.corpus import get_shuffle_partitions
from crosstally.llm.pigeonhole import ProbePlan, generate_flip_masks, to_bitmasks
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

TILE_SIZE = 1024

_BUCKET_KEYS = ["partition", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "probe_slice", "entry_slice"]
_PROBES_PER_BATCH = 2**18


def link_fingerprints(
    fingerprints: DataFrame, plan: ProbePlan, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`left`, `right`) connecting fingerprints within the plan's Hamming distance.

    The edges form the same connected components as the full set of matching pairs. Values in the
    `fingerprint` column must be distinct and non-null. The input is scanned twice.
    """
    is_probe = col("is_probe")
    tiles = (
        _tile_skewed_buckets(
            _generate_entries_and_probes(fingerprints, plan), tile_size
        )
        .repartition(get_shuffle_partitions(fingerprints), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(
            collect_list(when(is_probe, col("fingerprint"))).alias("probes"),
            collect_list(when(~is_probe, col("fingerprint"))).alias("entries"),
        )
        # Matches are symmetric, so only the larger fingerprint of each pair needs to probe.
        .filter(array_max("probes") > array_min("entries"))
    )
    max_distance = plan.max_distance

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, entries in zip(*map(_to_numpy_arrays, batch.columns)):
                distances = np.bitwise_count(
                    (probes[:, None] ^ entries).view(np.uint64)
                )
                matches = np.nonzero(
                    (distances <= max_distance) & (probes[:, None] > entries)
                )
                if len(matches[0]):
                    yield _build_spanning_forest(
                        probes[matches[0]], entries[matches[1]]
                    )

    return tiles.select("probes", "entries").mapInArrow(
        verify_candidates, "left bigint, right bigint"
    )


def _generate_entries_and_probes(fingerprints: DataFrame, plan: ProbePlan) -> DataFrame:
    def generate_bucket_rows(
        partition: int, values: np.ndarray, radius: int, is_probe: bool
    ):
        mask = to_bitmasks(plan.partitions)[partition]
        flip_masks = generate_flip_masks(plan.partitions[partition], radius)
        for chunk in np.array_split(
            values, 1 + len(values) * len(flip_masks) // _PROBES_PER_BATCH
        ):
            keys = ((chunk & mask)[:, None] ^ flip_masks).ravel()
            columns = {
                "partition": np.full(len(keys), partition, np.int32),
                "key": keys,
                "is_probe": np.full(len(keys), is_probe),
                "fingerprint": np.repeat(chunk, len(flip_masks)),
            }
            yield pa.record_batch(columns)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for partition, thresholds in enumerate(plan.thresholds(values)):
                yield from generate_bucket_rows(partition, values, 0, is_probe=False)
                for radius in np.unique(thresholds[thresholds >= 0]):
                    probe_values = values[thresholds == radius]
                    yield from generate_bucket_rows(
                        partition, probe_values, radius, is_probe=True
                    )

    schema = "partition int, key bigint, is_probe boolean, fingerprint bigint"
    return fingerprints.select("fingerprint").mapInArrow(expand_batches, schema)


def _tile_skewed_buckets(bucket_rows: DataFrame, tile_size: int) -> DataFrame:
    """Salt both sides of each skewed bucket, replicating rows across the other side's slices."""
    sides = {"probe": col("is_probe"), "entry": ~col("is_probe")}
    slice_counts = [
        ceil(count_if(sides[side]) / tile_size).alias(f"{side}_slices")
        for side in sides
    ]
    skewed_buckets = bucket_rows.groupBy(*_BUCKET_KEYS).agg(*slice_counts)
    skewed_buckets = materialize(
        skewed_buckets.filter(greatest("probe_slices", "entry_slices") > 1)
    )
    bucket_rows = lookup_join(bucket_rows, skewed_buckets, _BUCKET_KEYS)
    for side, is_on_side in sides.items():
        n_slices = greatest(f"{side}_slices", lit(1))
        salt = array(pmod(xxhash64("fingerprint"), n_slices))
        slice_ids = when(is_on_side, salt).otherwise(sequence(lit(0), n_slices - 1))
        bucket_rows = bucket_rows.withColumn(f"{side}_slice", explode(slice_ids))
    return bucket_rows


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique([left, right], return_inverse=True)
    root = np.arange(len(nodes))
    while np.ptp(endpoints := root[endpoints].reshape(2, -1), axis=0).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"left": nodes[is_non_root], "right": nodes[root[is_non_root]]}
    )
