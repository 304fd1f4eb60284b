"""Mix sources into a single stream that maintains each source's target proportion throughout.

Each source's documents are reshuffled for every epoch needed to reach its target, concatenated, and
split into blocks with a fixed word count. A low-discrepancy schedule assigns a source to each slot
in the stream, and a source's nth slot is joined to its nth block. This shuffles only ids and sizes.
The only table processed by a single task has one row per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crosstally.llm.corpus import count_words, document_key, get_shuffle_partitions
from crosstally.llm.offsets import with_offsets
from crosstally.llm.schedule import BANDS_PER_TASK, schedule_slots
from crosstally.operators.joins import lookup_join
from crosstally.operators.ranking import top_n_per_group
from crosstally.sources.scratch import materialize

# Weights keyed by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
BLOCK_WORDS = 1024


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Documents are identified by `key`, which includes `doc_id` and `source`.

    - `sources`: `source`, `weight`, `source_size` and `target`. Sizes and targets are in words.
    - `sizes`: `key`, `copy` and `size` for each input row. `copy` indexes duplicate rows from 0.
    - `pieces`: the mixed stream. Each row places `length` words of a `key` and `copy`, from word
      `start`, at `offset` in `slot`. `epoch` is the zero-based pass over the source.
    """

    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each input row's `size`, source statistics and sampled word count (`taken`)."""
        taken_df = self.pieces.groupBy("key", "copy").agg(
            F.sum("length").alias("taken")
        )
        joined_df = self.sizes.join(taken_df, ["key", "copy"], "left").select(
            "key.*", "size", "taken"
        )
        metric_cols = [
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        ]
        return _join_sources(joined_df, self.sources).select(
            "doc_id", *metric_cols, "source", "weight"
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows of `documents` in stream order, once per epoch.

        The document truncated by each source's target is kept if at least half of it was sampled.
        Documents with no words are excluded from the stream.
        """
        occurrences = (
            self.pieces.groupBy("key", "copy", "epoch", "size")
            .agg(
                F.min(struct("slot", "offset")).alias("at"),
                F.sum("length").alias("taken"),
            )
            .filter(2 * col("taken") >= col("size"))
        )
        keyed_df = documents.select(_key_column(), struct("*").alias("row"))
        deduplicated_df = top_n_per_group(keyed_df, ["key"], ["key"], 1)
        return deduplicated_df.join(occurrences, "key").orderBy("at").select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `documents` (`doc_id`, `text`, `source`) with `budget_share` times their word count.

    Each source's target is rounded to a whole word, and only its last block can be partial. The
    plan is deterministic for the same rows and seed, regardless of row order or partitioning.

    Null is treated as a regular source, and null text has size 0. Duplicate rows and rows with null
    ids count as separate documents. Long texts span multiple blocks. Empty input gives an empty plan.
    """
    doc_counts = (
        documents.groupBy(_key_column(), count_words("text").alias("size"))
        .agg(count("*").alias("n_copies"))
        .withColumn("source", col("key.source"))
    )
    doc_counts = materialize(doc_counts)
    total_words = col("size") * col("n_copies")
    source_sizes = doc_counts.groupBy("source").agg(
        F.sum(total_words).alias("source_size")
    )
    sources = materialize(
        compute_source_targets(source_sizes, weights, budget_share, max_epochs)
    )

    quota = F.round("target").cast("bigint")
    quotas = sources.withColumns(
        {"quota": quota, "n_blocks": ceil(quota / block_words)}
    )
    blocks = _split_into_blocks(
        _assign_word_offsets(doc_counts, quotas, seed), block_words
    )
    pieces = lookup_join(
        blocks, schedule_slots(quotas), ["source", "block"], "inner", nulls_match=True
    )
    return MixPlan(
        sources,
        _explode_copies(doc_counts).select("key", "copy", "size"),
        pieces.drop("block"),
    )


def compute_source_targets(
    source_sizes: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add `weight` and `target` to a DataFrame with one `source_size` row per `source`.

    The budget is allocated by weight. Each target is capped at `max_epochs` times the source size,
    and any excess is redistributed to the other sources. Sources with no weight get a target of 0.
    """
    weighted_df = source_sizes.withColumn("weight", _source_weight(weights))
    cap = col("source_size").cast("double") * max_epochs
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    budget = F.sum("source_size").over(global_window) * budget_share
    capped_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum("weight").over(global_window) - F.sum("weight").over(
        saturation_window
    )
    # Water-filling level: words per unit of weight, assuming only the preceding sources are capped.
    # Capping too few or too many sources underestimates the true level, so take the maximum.
    level = try_divide(budget - capped_words, remaining_weight + col("weight"))
    levels_df = weighted_df.withColumn(
        "level", when(col("weight") > 0, level).otherwise(0)
    )
    target = least(cap, col("weight") * F.max("level").over(global_window))
    return levels_df.select("source", "weight", "source_size", target.alias("target"))


def _key_column() -> Column:
    return document_key(with_source=True).alias("key")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        source_names = array(*(array(lit(name).cast("string")) for name in weights))
        index = array_position(source_names, array("source")).cast("int") - 1
    else:
        index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
            values
        )
    return coalesce(get(lit([float(value) for value in values]), index), lit(0.0))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(df, sources, ["source"], "inner", nulls_match=True)


def _explode_copies(df: DataFrame) -> DataFrame:
    return df.withColumn("copy", explode(sequence(lit(0), col("n_copies") - 1)))


def _assign_word_offsets(
    doc_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return one row per document occurrence, with its word offset within the source as `first`."""
    n_epochs = ceil(col("quota") / col("source_size"))
    occurrences = (
        _join_sources(
            doc_counts.filter(col("size") > 0), quotas.filter(col("quota") > 0)
        )
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    band_bits = (get_shuffle_partitions(doc_counts) * BANDS_PER_TASK).bit_length()
    band = shiftright("draw", 64 - band_bits)
    total_words = col("size") * col("n_copies")
    offsets_df = _explode_copies(
        with_offsets(
            occurrences, ["source", "epoch"], band, ["draw", "key"], total_words
        )
    )
    offset_in_epoch = col("offset") + col("copy") * col("size")
    doc_start = col("epoch") * col("source_size") + offset_in_epoch
    return offsets_df.withColumn("first", doc_start).filter(col("first") < col("quota"))


def _split_into_blocks(occurrences: DataFrame, block_words: int) -> DataFrame:
    doc_start = col("first")
    doc_end = least(col("first") + col("size"), "quota")
    blocks = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return occurrences.withColumn("block", explode(blocks)).select(
        *("key", "copy", "size", "source", "epoch", "block"),
        (piece_start - doc_start).alias("start"),
        (least(doc_end, block_start + block_words) - piece_start).alias("length"),
        (piece_start - block_start).alias("offset"),
    )
