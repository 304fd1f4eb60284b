"""HTML tables for alert messages, built as string expressions."""

import html
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat, lit, replace

from crosstally.functions.columns import ColumnOrName, as_column

# HTML special characters. The ampersand must come first to avoid double-escaping the others.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
# Email clients strip style sheets, so styles are inline.
_TABLE_STYLE = "border-collapse:collapse;font-family:sans-serif;text-align:right"
_HEADER_STYLE = "background:#dce6f4"


def escape(value: ColumnOrName) -> Column:
    """Cast a value to an HTML-escaped string. Null becomes an empty string."""
    text = coalesce(as_column(value).cast("string"), lit(""))
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_element(tag: str, *content: Column) -> Column:
    """Wrap already-rendered HTML content in a tag."""
    return concat(lit(f"<{tag}>"), *content, lit(f"</{tag}>"))


def render_table_row(columns: Sequence[ColumnOrName]) -> Column:
    """Render a table row with one escaped cell per column."""
    return render_element(
        "tr", *(render_element("td", escape(column)) for column in columns)
    )


def table(headings: Sequence[str], rows: ColumnOrName) -> Column:
    """Render a table with a header row followed by an array of `render_table_row` values."""
    header_cells = "".join(f"<th>{html.escape(heading)}</th>" for heading in headings)
    prefix = (
        f'<table border="1" cellpadding="4" style="{_TABLE_STYLE}">'
        f'<thead style="{_HEADER_STYLE}"><tr>{header_cells}</tr></thead>'
    )
    return concat(
        lit(prefix), render_element("tbody", array_join(rows, "")), lit("</table>")
    )
