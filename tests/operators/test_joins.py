import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from crosstally.operators.joins import (
    stream_semi_join,
    lookup_join,
    full_outer_join,
    union_by_name,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import LARGE_TABLE_CONFIG, get_executed_plan


@pytest.fixture
def facts(rows):
    return rows.of(
        {"key": "string", "n": "int"}, [("a", 1), ("a", 2), ("", 3), (None, 4)]
    )


@pytest.fixture
def entries(rows):
    return rows.of(
        {"key": "string", "label": "string"}, [("a", "first"), (None, "unknown")]
    )


def test_lookup_join_matches_null_keys_only_when_enabled(facts, entries):
    non_null_key_rows = [("a", 1, "first"), ("a", 2, "first"), ("", 3, None)]
    assert_same_rows(
        lookup_join(facts, entries, ["key"]), [*non_null_key_rows, (None, 4, None)]
    )
    null_safe_df = lookup_join(facts, entries, ["key"], nulls_match=True)
    assert_same_rows(null_safe_df, [*non_null_key_rows, (None, 4, "unknown")])
    assert_same_rows(
        lookup_join(facts, entries, ["key"], "left_anti"), [("", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_with_aggregated_lookup_table(spark, configure, how):
    configure(LARGE_TABLE_CONFIG)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts = spark.range(0, 90_000, 1, 8).withColumn("key", skewed_key)
    key_counts = facts.groupBy("key").count().filter("count > 1")
    joined_df = lookup_join(facts, key_counts, ["key"], how)
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.max(F.hash(*joined_df.columns)))
    )


@pytest.mark.parametrize(
    "max_broadcast_keys, join", [(3, "BroadcastHashJoin"), (2, "SortMerge")]
)
def test_stream_semi_join_broadcasts_only_within_key_limit(
    rows, facts, max_broadcast_keys, join
):
    keys_df = rows.of({"key": "string"}, [("a",), ("a",), (None,)])
    matched_df = stream_semi_join(facts, keys_df, "key", "n", max_broadcast_keys)
    assert_same_rows(matched_df, [("a", 1), ("a", 2)])
    assert join in get_executed_plan(matched_df)


def test_union_by_name_aligns_columns_and_keeps_duplicates(entries):
    union_df = union_by_name(
        entries, entries.select("label", "key"), entries.select("key")
    )
    assert_same_rows(
        union_df, [("a", "first"), (None, "unknown")] * 2 + [("a", None), (None, None)]
    )


def test_full_outer_join_distinguishes_missing_from_zero(rows):
    left = rows.of({"key": "string", "x": "int"}, [("a", 0), ("b", 1)])
    right = rows.of({"key": "string", "y": "int"}, [("b", -2), ("c", 0)])
    expected = [("a", 0, None), ("b", 1, -2), ("c", None, 0)]
    assert_same_rows(full_outer_join(["key"], left, right), expected)
