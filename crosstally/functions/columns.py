"""Helpers for referencing columns and combining predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if no column is null. Unlike `dropna`, this pushes down to the Parquet scan."""
    return all_of(as_column(column).isNotNull() for column in columns)


def null_as_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(as_column(condition), lit(False))
