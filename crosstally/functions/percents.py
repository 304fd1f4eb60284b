"""Compute, format and parse the percentages used in alerts.

Thresholds apply to the rounded value, so the order of floating-point operations and the rounding
mode are part of each metric's definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    nanvl,
    rint,
    substring_index,
    try_divide,
    when,
)

from crosstally.functions.columns import ColumnOrName, as_column, null_as_false


def gap_percent(observed: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return the percent shortfall of `observed` from `expected`, rounded half-even to one decimal.

    A negative value means over-reporting. Returns null if `expected` is 0.
    """
    return rint((100 - try_divide(observed, expected) * 100) * 10) / 10


def ratio_percent(count: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return `count` as a percentage of `baseline`, rounded half away from zero to one decimal.

    Returns null if `baseline` is 0.
    """
    return F.round(try_divide(count, baseline) * 100 * 10) / 10


def format_percent(percent: ColumnOrName) -> Column:
    """Format a percentage as a string such as `-12.5%`, preserving nulls."""
    percent = as_column(percent)
    return when(percent.isNotNull(), format_string("%.1f%%", percent))


def parse_percent(text: ColumnOrName) -> Column:
    """Parse the value before the first `%`, returning null if it is not numeric."""
    return substring_index(text, "%", 1).try_cast("double")


def exceeds_tolerance(percent: ColumnOrName, tolerance: float) -> Column:
    """Return true if the absolute value strictly exceeds `tolerance`; false for null and NaN."""
    return null_as_false(F.abs(nanvl(percent, lit(0.0))) > tolerance)
