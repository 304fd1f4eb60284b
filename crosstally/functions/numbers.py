"""Numeric helpers for parsing string counts and keeping sums non-null and finite."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    btrim,
    coalesce,
    lit,
    octet_length,
    struct,
    try_mod,
    when,
)

from crosstally.functions.columns import ColumnOrName, as_column

# Euclid's algorithm takes at most this many divisions for 64-bit integers.
_MAX_GCD_ITERATIONS = 92


def parse_count(text: ColumnOrName) -> Column:
    """Parse one to nine ASCII digits as BIGINT. Other input (`1.0`, `-1`, ` 1`) becomes null."""
    text = as_column(text)
    only_digits = btrim(text, lit(string.digits)) == ""
    return when(octet_length(text).between(1, 9) & only_digits, text.try_cast("bigint"))


def finite(number: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(number), lit(0))


def sum_or_zero(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(number))


def sum_if(condition: Column, number: ColumnOrName) -> Column:
    """Aggregate the rows that match the condition with `sum_or_zero`."""
    return sum_or_zero(when(condition, as_column(number)))


def greatest_common_divisor(numbers: ColumnOrName) -> Column:
    """Return the greatest common divisor of an array of positive BIGINT values."""

    def make_state(larger: Column, smaller: Column) -> Column:
        return struct(larger.alias("larger"), smaller.alias("smaller"))

    def euclid_step(state: Column, _: Column) -> Column:
        next_state = make_state(state.smaller, try_mod(state.larger, state.smaller))
        return when(state.smaller == 0, state).otherwise(next_state)

    def gcd(a: Column, b: Column) -> Column:
        iterations = array_repeat(lit(0), _MAX_GCD_ITERATIONS)
        return aggregate(iterations, make_state(a, b), euclid_step).larger

    return aggregate(numbers, lit(0).cast("bigint"), gcd)
