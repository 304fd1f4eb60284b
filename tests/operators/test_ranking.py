import random

from pyspark.sql.functions import desc, least, lit

from crosstally.operators.ranking import (
    with_global_row_number,
    rank_descending,
    top_n_per_group,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_explain_output


def test_rank_descending_matches_brute_force_rank(rows):
    rng = random.Random(0)
    amounts = [1.0] * 20 + [0.0, -0.0, -2.5, 1e300, -1e300, 1e-9, -1e-9]
    amounts += [1000 + step / 1000 for step in range(30)]
    records = [(rng.choice(["a", "b", None]), rng.choice(amounts)) for _ in range(500)]
    expected = [
        (
            key,
            amount,
            1
            + sum(
                other_key == key and other_amount > amount
                for other_key, other_amount in records
            ),
        )
        for key, amount in records
    ]
    df = rows.of({"key": "string", "amount": "double"}, records)
    assert_same_rows(rank_descending(df, ["key"], "amount"), expected)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", least("id", lit(1)))
    top_df = top_n_per_group(df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_explain_output(top_df)
    assert_same_rows(top_df, [(0, 0, 1), (999, 1, 1), (998, 1, 2)])


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000)
    expected = [(n, 5000 - n, 5000) for n in range(5000)]
    assert_same_rows(with_global_row_number(df, [df.id.desc()]), expected)
