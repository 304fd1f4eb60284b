"""Join and union operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from crosstally.functions.columns import all_not_null

MAX_BROADCAST_KEYS = 1_000_000
SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits a hot key across tasks, unless the join shares its partitioning with an upstream
    or downstream aggregation or window. A null-safe join condition gets its own partitioning,
    which is never shared, so skewed partitions can always be split.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    aliases = {key: f"_entry_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def stream_semi_join(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi join a stream to a lookup table, handling skew without adaptive query execution.

    Counts the lookup keys and broadcasts them if there are at most `max_broadcast_keys`. Otherwise
    the join is salted with a hash of column `salt_by` to spread each key's rows across tasks.
    """
    keys = lookup_df.select(key)
    if keys.count() <= max_broadcast_keys:
        return stream_df.join(broadcast(keys), key, "left_semi")
    salted_keys = keys.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted_stream = stream_df.withColumn("_salt", pmod(F.hash(salt_by), SALT_BUCKETS))
    return salted_stream.join(
        salted_keys.hint("merge"), [key, "_salt"], "left_semi"
    ).drop("_salt")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join any number of DataFrames in one shuffle. Each must have one row per key."""
    unioned = union_by_name(*dfs)
    aggregations = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*aggregations)
