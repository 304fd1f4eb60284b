"""Helpers to evaluate an expensive expression once per row, regardless of optimizer inlining."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, inline, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    The optimizer may inline a column that is referenced directly inside a lambda, which
    re-evaluates it for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Downstream filters on them do not re-evaluate the struct."""
    return inline(array(struct))


def array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum the integer `value_fn(item)` over the items of an array."""
    return aggregate(
        items, lit(0).cast("bigint"), lambda acc, item: acc + value_fn(item)
    )
