"""Helpers for inspecting Spark execution plans and jobs."""

import contextlib
import io
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Make Spark use large-table join strategies on small test data.
LARGE_TABLE_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_explain_output(df).split("\n+- == Initial Plan ==")[0]


def get_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run an action and return the IDs of the Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id)
