"""A low-discrepancy schedule that assigns a source to each slot of a training stream.

Slot k maps to the point `k * ratio mod 1`, using the golden ratio, and is assigned to the source
whose cumulative weight interval contains that point. The points are evenly distributed, so every
source is close to its target proportion in any contiguous range of slots.

The ratio is approximated by a fraction `stride / n_slots` in lowest terms. The points then hit each
multiple of `1 / n_slots` once, so each source gets exactly its quota over the whole stream.
"""

from itertools import count, islice
from math import gcd, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, floor, lit, sequence

from crosstally.functions.numbers import sum_or_zero
from crosstally.llm.corpus import get_shuffle_partitions
from crosstally.llm.offsets import with_offsets

GOLDEN_RATIO = (sqrt(5) - 1) / 2
BANDS_PER_TASK = 4

_STRIDE_CANDIDATE_COUNT = 64


def choose_golden_stride(n_slots: int) -> int:
    """Return a stride that is coprime to `n_slots` and close to `n_slots * GOLDEN_RATIO`.

    The discrepancy is bounded by the sum of the continued fraction terms, so this picks the nearby
    candidate with the smallest sum.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    target_stride = round(n_slots * GOLDEN_RATIO)
    candidates = (
        target_stride + sign * distance for distance in count() for sign in (1, -1)
    )
    coprime_strides = (
        stride
        for stride in candidates
        if stride > 0 and gcd(stride, max(n_slots, 1)) == 1
    )
    return min(
        islice(coprime_strides, _STRIDE_CANDIDATE_COUNT),
        key=sum_continued_fraction_terms,
    )


def schedule_slots(quotas: DataFrame) -> DataFrame:
    """Return one row per zero-based `slot`, with its `source` and rank in that source (`block`).

    `quotas` has one row per `source`, with its `n_blocks`. Slots are generated and ranked in
    parallel, regardless of skew between sources.
    """
    n_slots, n_sources = quotas.agg(sum_or_zero("n_blocks"), F.count("*")).first()
    n_partitions = get_shuffle_partitions(quotas)
    # With at least one band per source, each point is compared to about two intervals on average.
    n_bands = max(n_partitions * BANDS_PER_TASK, n_sources)

    def get_band(position: Column) -> Column:
        return floor(position / (n_slots // n_bands + 1))

    end = F.sum("n_blocks").over(Window.orderBy(asc_nulls_last("source")))
    intervals = (
        quotas.filter(col("n_blocks") > 0)
        .select(
            "source", (end - col("n_blocks")).alias("first"), (end - 1).alias("last")
        )
        .withColumn(
            "band", explode(sequence(get_band(col("first")), get_band(col("last"))))
        )
    )
    point = (
        col("slot").cast("decimal(19)")
        * choose_golden_stride(n_slots)
        % max(n_slots, 1)
    )
    slots = (
        quotas.sparkSession.range(0, n_slots, 1, n_partitions)
        .toDF("slot")
        .withColumn("point", point.cast("bigint"))
        .withColumn("band", get_band(col("point")))
        .join(intervals, "band")
        .filter(col("point").between(col("first"), col("last")))
        .select("slot", "source")
    )
    ranked = with_offsets(slots, ["source"], get_band(col("slot")), ["slot"], lit(1))
    return ranked.withColumnRenamed("offset", "block")
