"""SparkSession factory with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("crosstally").config(
        map=DEFAULT_SPARK_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
