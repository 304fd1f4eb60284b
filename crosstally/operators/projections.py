"""Projection helpers for expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` once per row regardless of downstream use.

    Spark inlines a projected column's expression into every filter on it, so a regex or JSON
    parser would run several times. Generator output is not inlined, and filters on the other
    columns are still pushed down to the scan.
    """
    return df.withColumn(output_col, explode(array(expr)))
