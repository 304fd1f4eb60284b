import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from crosstally.llm.hamming import link_fingerprints
from crosstally.llm.pigeonhole import (
    choose_partition_count,
    find_min_cost_allocation,
    plan_probes,
)
from crosstally.llm.queries import near_duplicates
from crosstally.llm.simhash import to_hex, drop_near_duplicates, group_near_duplicates
from tests.llm.texts import EDGE_CASE_TEXTS, prose, read_stored_rows, words
from tests.support.compare import assert_same_rows


def reference_simhash(text: str | None) -> int:
    doc_words = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        " ".join(doc_words[n : n + 3])
        for n in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(n_nodes: int, edges) -> list[int]:
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def brute_force_groups(values: np.ndarray, max_distance: int = 3) -> list[int]:
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    return reference_component_ids(
        len(values), np.argwhere(distances <= max_distance).tolist()
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    values = [reference_simhash(text) for _, text in rows]
    roots = brute_force_groups(np.array(values, np.uint64))
    return [
        (row[0], f"{value:016x}", rows[root][0])
        for row, value, root in zip(rows, values, roots)
    ]


def clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate random walks (1-5 bit flips per step) and a dense cluster varying in only 18 bits."""
    rng, values = random.Random(seed), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(20):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    values.update(value ^ rng.getrandbits(18) << 46 for _ in range(400))
    return np.array(sorted(values), np.uint64).view(np.int64)


def create_fingerprint_df(spark, values: np.ndarray):
    return spark.createDataFrame(pa.table({"fingerprint": values}))


@pytest.mark.parametrize(
    "max_distance, n_partitions, probe_cost, tile_size",
    [
        (3, None, 200, 1024),
        (3, 4, 0, 16),
        (3, 2, 1, 64),
        (4, 3, 1, 1024),
        (0, None, 200, 8),
    ],
)
def test_components_match_brute_force(
    spark, max_distance, n_partitions, probe_cost, tile_size
):
    values = clustered_fingerprints(1)
    fingerprints_df = create_fingerprint_df(spark, values)
    plan = plan_probes(fingerprints_df, max_distance, n_partitions, probe_cost)
    index_by_value = {value: i for i, value in enumerate(values.tolist())}
    linked_pairs = link_fingerprints(fingerprints_df, plan, tile_size).collect()
    edges = [
        (index_by_value[left], index_by_value[right]) for left, right in linked_pairs
    ]
    assert reference_component_ids(len(values), edges) == brute_force_groups(
        values, max_distance
    )


def test_dense_cluster_yields_far_fewer_edges_than_near_duplicate_pairs(spark):
    fingerprints_df = create_fingerprint_df(spark, np.arange(2**11))
    assert (
        link_fingerprints(fingerprints_df, plan_probes(fingerprints_df, 3)).count()
        < 10 * 2**11
    )


def test_min_cost_allocation_matches_brute_force():
    costs = np.random.default_rng(1).random((4, 5, 50)).cumsum(axis=1)
    allocation = find_min_cost_allocation(costs)
    candidates = [units for units in product(range(5), repeat=4) if sum(units) == 4]
    for query in range(50):
        best = min(candidates, key=lambda units: costs[range(4), units, query].sum())
        assert tuple(allocation[:, query]) == best


def test_dense_cluster_gets_nonuniform_thresholds_from_exact_candidate_counts(spark):
    values = clustered_fingerprints(2)
    plan = plan_probes(create_fingerprint_df(spark, values), 3, probe_cost=1)
    thresholds = plan.thresholds(values)
    assert (thresholds.sum(axis=0) == 0).all() and thresholds.min() == -1
    differences = (values[:, None] ^ values).view(np.uint64)
    distances = np.bitwise_count(
        differences & sum(1 << bit for bit in plan.partitions[0])
    )
    counts = [(distances <= radius).sum(axis=0) for radius in range(4)]
    assert plan.estimate_candidates(values, 0) == pytest.approx(np.array(counts))


def test_correlated_bits_share_a_partition(spark):
    rng = np.random.default_rng(1)
    correlated_mask = sum(1 << bit for bit in range(0, 48, 3))
    values = (
        rng.integers(-(2**63), 2**63, 2000) & ~correlated_mask
        | rng.integers(0, 2, 2000) * correlated_mask
    )
    partitions = plan_probes(create_fingerprint_df(spark, values), 3).partitions
    assert list(range(0, 48, 3)) in map(sorted, partitions)
    assert sorted(sum(partitions, [])) == list(range(64))


def test_partition_count_decreases_as_corpus_grows():
    assert [choose_partition_count(10**power, 3) for power in (5, 8, 11)] == [4, 3, 2]


def test_groups_match_brute_force_on_edge_cases_and_duplicates(table):
    base = prose(1, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        prose(2, 40_000),
        *(f"{base} {n}" for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, base), (None, prose(3, 30))]
    groups_df = group_near_duplicates(table(rows))
    assert_same_rows(
        groups_df.withColumn("fingerprint", to_hex("fingerprint")),
        expected_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    first, second, third = (prose(seed, 1000) for seed in range(3))
    rows = [(5, first), (2, first + " "), (2, first + " "), (None, first), (2, second)]
    documents_df = table([*rows, (None, third), (8, None), (9, "")])
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = [(2, first + " "), (2, second), (None, third), (8, None)]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(table):
    assert group_near_duplicates(table([])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(near_duplicates(spark, sample_dir), expected_groups(documents))
