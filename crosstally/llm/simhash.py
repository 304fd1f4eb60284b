"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any
number of exact copies contributes only one value to it.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from crosstally.functions.columns import ColumnOrName
from crosstally.llm.corpus import document_key, coalesce_empty
from crosstally.llm.hamming import link_fingerprints
from crosstally.llm.pigeonhole import FINGERPRINT_BITS, plan_probes
from crosstally.operators.components import connected_components
from crosstally.operators.joins import lookup_join
from crosstally.operators.ranking import top_n_per_group
from crosstally.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_VOTES_PER_BATCH = 2**15


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased, and repeated shingles count each time. A text shorter than a
    shingle is treated as a single shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bit_scores = np.zeros(FINGERPRINT_BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _VOTES_PER_BATCH), "<u8")):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
            bit_scores += 2 * bit_counts.astype(np.int64) - len(batch)
        return np.packbits(bit_scores > 0).tobytes()

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(text.as_py()) for text in texts), "<i8"
            )
        )

    return simhash_udf(coalesce_empty(text).cast("binary"))


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` per row of `documents` (`doc_id`, `text`).

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and empty texts are linked
    like any other. Duplicate rows are preserved. `component_id` is null only if every id in the
    component is null.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    leaders = _select_group_leaders(fingerprints, "doc_id", max_distance)
    return lookup_join(
        fingerprints,
        leaders.withColumnRenamed("leader", "component_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all of its columns.

    Exactly one row per group is kept, even with duplicate rows or ids. Null ids sort last.
    """
    key = document_key().alias("key")
    fingerprints = materialize(
        documents.select(key, simhash("text", shingle_words).alias("fingerprint"))
    )
    leaders = _select_group_leaders(fingerprints, "key", max_distance).select(
        col("leader").alias("key")
    )
    unique_rows = top_n_per_group(
        documents.select(key, struct("*").alias("row")), ["key"], ["key"], 1
    )
    return unique_rows.join(leaders.distinct(), "key", "left_semi").select("row.*")


def _select_group_leaders(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` to its `leader`, the minimum `order_col` in its connected component."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias("first"))
    )
    links = link_fingerprints(nodes, plan_probes(nodes, max_distance))
    edges = links.select(*(col(endpoint).cast("string") for endpoint in links.columns))
    components = connected_components(edges).select(
        col("node").cast("bigint").alias("fingerprint"), "component"
    )
    linked_nodes = materialize(components.join(nodes, "fingerprint"))
    component_leaders = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    node_leaders = lookup_join(linked_nodes, component_leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    return nodes.join(node_leaders, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
