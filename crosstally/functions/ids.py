"""Helpers for ids and the sentinel values the three source systems use for missing ids."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from crosstally.functions.columns import ColumnOrName, as_column

# The analytics tool's sentinel for an unknown value.
NOT_SET = "(not set)"
# Sentinels sent by web forms that fail to capture a browser or click id.
BLANK_IDS = ("", "0")


def is_captured(identifier: ColumnOrName) -> Column:
    """Return whether a browser or click id is non-blank. Null input returns null."""
    return ~as_column(identifier).isin(*BLANK_IDS)


def null_if_blank(identifier: ColumnOrName) -> Column:
    """Replace a blank browser or click id with null."""
    return when(is_captured(identifier), as_column(identifier))


def is_set(value: ColumnOrName) -> Column:
    """Return whether an analytics value differs from `(not set)`. Null input returns null."""
    return as_column(value) != NOT_SET


def coalesce_not_set(value: ColumnOrName) -> Column:
    """Replace null with `(not set)`."""
    return coalesce(as_column(value), lit(NOT_SET))


def flat_key(*identifiers: ColumnOrName) -> Column:
    """Concatenate ids without a separator to build the legacy join key; null if any id is null."""
    return concat(*identifiers)
