"""Plan a Hamming distance search over 64-bit fingerprints.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds
sum to `max_distance - m + 1`. Any two fingerprints within `max_distance` are then within the
threshold of at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
This holds for any partitioning and any such thresholds, so both are chosen to reduce the candidate
count. The statistics computed here affect only the cost of a search, never its results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FINGERPRINT_BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 200
# Wider partitions are split into chunks with one histogram each. Chunks are assumed independent.
_HISTOGRAM_BITS = 16

Bits = Sequence[int]


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions, with a histogram of all fingerprints for each chunk of each partition."""

    partitions: Sequence[Bits]
    histograms: Sequence[Sequence[np.ndarray]]
    max_distance: int
    probe_cost: float = PROBE_COST

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds by partition and fingerprint. -1 skips the partition."""
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        for partition_index, bits in enumerate(self.partitions):
            probe_counts = [
                [hamming_ball_size(len(bits), radius)]
                for radius in range(self.max_distance + 1)
            ]
            candidate_counts = self.estimate_candidates(fingerprints, partition_index)
            costs[partition_index, 1:] = candidate_counts + self.probe_cost * np.array(
                probe_counts
            )
        return find_min_cost_allocation(costs) - 1

    def estimate_candidates(
        self, fingerprints: np.ndarray, partition_index: int
    ) -> np.ndarray:
        """Estimate the candidate count in one partition for each threshold and query fingerprint."""
        counts_by_distance = np.zeros((self.max_distance + 1, len(fingerprints)))
        counts_by_distance[0] = self.histograms[partition_index][0].sum()
        for chunk, fractions in zip(
            _chunk_bits(self.partitions[partition_index]), self._shares[partition_index]
        ):
            distance_pmf = fractions[:, _extract_bits(fingerprints, chunk)]
            counts_by_distance = np.array(
                [
                    (counts_by_distance[: n + 1] * distance_pmf[n::-1]).sum(axis=0)
                    for n in range(len(distance_pmf))
                ]
            )
        return counts_by_distance.cumsum(axis=0)

    @cached_property
    def _shares(self) -> list[list[np.ndarray]]:
        return [
            [self._shares_at_distance(hist) for hist in chunk_hists]
            for chunk_hists in self.histograms
        ]

    def _shares_at_distance(self, histogram: np.ndarray) -> np.ndarray:
        """Return the fraction of fingerprints at each exact Hamming distance from each value."""
        fractions = np.zeros((self.max_distance + 1, len(histogram)))
        fractions[0] = histogram / max(histogram.sum(), 1)
        values = np.arange(len(histogram))
        for bit in range(len(histogram).bit_length() - 1):
            fractions[1:] += fractions[:-1, values ^ (1 << bit)]
        return fractions


def plan_probes(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    probe_cost: float = PROBE_COST,
) -> ProbePlan:
    """Fit a probe plan to the entire `fingerprint` column, collecting only fixed-size aggregates."""
    n_fingerprints, pair_counts = _count_bit_pairs(fingerprints)
    n_partitions = n_partitions or choose_partition_count(
        n_fingerprints, max_distance, probe_cost
    )
    partitions = group_correlated_bits(
        _compute_correlations(pair_counts, n_fingerprints), n_partitions
    )
    return ProbePlan(
        partitions,
        _compute_histograms(fingerprints, partitions),
        max_distance,
        probe_cost,
    )


def choose_partition_count(
    n_fingerprints: int, max_distance: int, probe_cost: float = PROBE_COST
) -> int:
    """Return the number of bit partitions with the lowest estimated search cost.

    Fewer, wider partitions need more probes but produce fewer candidates, which is cheaper at scale.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        radii = [
            (max_distance + 1 + n) // n_partitions - 1 for n in range(n_partitions)
        ]
        return sum(hamming_ball_size(width, radius) for radius in radii) * (
            probe_cost + n_fingerprints / 2**width
        )

    return min(range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    correlations: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Build partitions of near-equal width by greedily adding the most correlated remaining bit.

    This concentrates the least selective bits in a few partitions, which threshold allocation
    can then skip.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining_partitions in range(n_partitions, 0, -1):
        partition_bits = []
        for _ in range(len(unassigned) // remaining_partitions):
            scores = abs_correlations[
                np.ix_(unassigned, partition_bits or unassigned)
            ].sum(axis=1)
            partition_bits.append(unassigned.pop(int(scores.argmax())))
        partitions.append(partition_bits)
    return partitions


def find_min_cost_allocation(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost allocation of units by dynamic programming, vectorized over queries.

    `costs[partition, units, query]` is the cost of allocating that many units to a partition.
    Returns the units by partition and query. Each query's units sum to `costs.shape[1] - 1`.
    """
    _, n_amounts, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(n_amounts)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(n_queries, n_amounts - 1)
    allocation = []
    for choice in reversed(choices):
        allocation.append(choice[remaining, np.arange(n_queries)])
        remaining = remaining - allocation[-1]
    return np.array([remaining, *reversed(allocation)])


def hamming_ball_size(width: int, radius: int) -> int:
    """Count the `width`-bit values within Hamming distance `radius` of any given value."""
    return sum(comb(width, distance) for distance in range(radius + 1))


def to_bitmasks(bit_sets: Sequence[Bits]) -> np.ndarray:
    """Convert each set of bit positions to a signed 64-bit mask."""
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def generate_flip_masks(bits: Bits, radius: int) -> np.ndarray:
    """Return all masks with at most `radius` of the given bits set."""
    return to_bitmasks(
        [subset for n in range(radius + 1) for subset in combinations(bits, n)]
    )


def _chunk_bits(bits: Bits) -> list[Bits]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _compute_correlations(pair_counts: np.ndarray, n_fingerprints: int) -> np.ndarray:
    joint = pair_counts / max(n_fingerprints, 1)
    marginal = joint.diagonal()
    stddev = np.sqrt(marginal * (1 - marginal))
    scale = np.outer(stddev, stddev)
    # Constant bits cannot distinguish fingerprints, so treat them as fully correlated with each other.
    both_constant = np.outer(stddev == 0, stddev == 0).astype(float)
    return np.divide(
        joint - np.outer(marginal, marginal), scale, out=both_constant, where=scale > 0
    )


def _count_bit_pairs(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the co-occurrence matrix of set bits."""

    def count_batch(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(np.int64)

    counts = _sum_over_batches(fingerprints, count_batch)
    return int(counts[-1]), counts[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)


def _compute_histograms(
    fingerprints: DataFrame, partitions: Sequence[Bits]
) -> list[list[np.ndarray]]:
    chunks = [chunk for bits in partitions for chunk in _chunk_bits(bits)]

    def count_batch(values: np.ndarray) -> np.ndarray:
        counts = [
            np.bincount(_extract_bits(values, bits), minlength=2 ** len(bits))
            for bits in chunks
        ]
        return np.concatenate(counts)

    end_offsets = np.cumsum([2 ** len(bits) for bits in chunks])
    histograms = iter(
        np.split(_sum_over_batches(fingerprints, count_batch), end_offsets[:-1])
    )
    return [[next(histograms) for _ in _chunk_bits(bits)] for bits in partitions]


def _sum_over_batches(fingerprints: DataFrame, count_batch) -> np.ndarray:
    """Apply `count_batch` to each batch of fingerprints and sum the resulting fixed-length vectors."""
    totals = count_batch(np.empty(0, np.int64))
    n_cells = len(totals)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            counts += count_batch(batch["fingerprint"].to_numpy())
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    input_df = fingerprints.select("fingerprint")
    partial_counts = input_df.mapInArrow(
        aggregate_partition, "cell bigint, count bigint"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    totals[cells.to_numpy()] = counts.to_numpy()
    return totals
