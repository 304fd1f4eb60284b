"""Helpers for parsing HTML tables in alert messages."""

from html.parser import HTMLParser


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables = 0
        self.rows = []
        self._in_cell = False

    def handle_starttag(self, tag, attrs):
        assert not self._in_cell, f"Unescaped <{tag}> in a cell"
        self.tables += tag == "table"
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th"):
            self.rows[-1].append("")
            self._in_cell = True

    def handle_endtag(self, tag):
        self._in_cell = False

    def handle_data(self, data):
        if self._in_cell:
            self.rows[-1][-1] += data


def extract_table_cells(body_html: str) -> list[list[str]]:
    """Return the cell text of the message's only table, starting with the header row."""
    parser = _TableParser()
    parser.feed(body_html)
    assert parser.tables == 1
    return parser.rows


def as_cells(row: tuple) -> list[str]:
    return ["" if value is None else str(value) for value in row]
