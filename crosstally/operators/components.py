"""Connected components by randomised contraction.

Each iteration assigns every node a new pseudo-random priority and merges it into the
lowest-priority node in its neighbourhood. This removes at least a quarter of the nodes on average,
so even a long chain converges in a logarithmic number of iterations (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). Each task first runs union-find on its local
edges, which widens the neighbourhood without extra shuffles, so very few iterations are needed in
practice.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

# Number of Arrow batches (10,000 edges each by default) per local union-find run.
BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, batches_at_a_time: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of the undirected `edges` (string columns `left` and `right`).

    Returns `node` and `component` for every node connected to another node. The component label is
    an arbitrary node of that component.
    """
    edges = edges.filter(col("left") != col("right"))
    merges = []
    for seed in count():
        edges = materialize(edges)
        if merges and edges.isEmpty():
            break
        merges.append(materialize(_choose_merges(edges, seed, batches_at_a_time)))
        edges = _contract_edges(edges, merges[-1])

    labels = merges.pop()
    for earlier_labels in reversed(merges):
        later_labels = labels.toDF("component", "_later")
        labels = lookup_join(earlier_labels, later_labels, ["component"]).select(
            "node", coalesce("_later", "component").alias("component")
        )
    return labels


def _choose_merges(edges: DataFrame, seed: int, batches_at_a_time: int) -> DataFrame:
    """Map each node to the lowest-priority node in any of its task-local components."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_at_a_time)):
            left, right, left_priority, right_priority = pa.Table.from_batches(
                chunk
            ).columns
            endpoints = pa.concat_arrays(left.chunks + right.chunks).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            priority = np.empty(len(nodes), np.int64)
            priority[codes] = np.concatenate([left_priority, right_priority])
            order = np.argsort(priority)
            left_ids, right_ids = np.split(np.argsort(order)[codes], 2)

            # Nodes are now indexed by priority. Link each root to its lowest neighbouring
            # root and compress paths until no edge connects two different trees.
            root = np.arange(len(nodes))
            while not np.array_equal(
                left_ids := root[left_ids], right_ids := root[right_ids]
            ):
                np.minimum.at(
                    root,
                    np.maximum(left_ids, right_ids),
                    np.minimum(left_ids, right_ids),
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]
            columns = [
                nodes.take(order),
                nodes.take(order[root]),
                priority[order[root]],
            ]
            yield pa.record_batch(columns, names=["node", "component", "priority"])

    priorities = [xxhash64(lit(seed), endpoint) for endpoint in ("left", "right")]
    return (
        edges.select("left", "right", *priorities)
        .mapInArrow(
            find_local_components, "node string, component string, priority bigint"
        )
        .groupBy("node")
        .agg(min_by("component", "priority").alias("component"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel edge endpoints using `merges`, then drop self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        merged = lookup_join(
            edges, merges.toDF(endpoint, "_merged"), [endpoint], "inner"
        )
        edges = merged.drop(endpoint).withColumnRenamed("_merged", endpoint)
    endpoints = [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()
