"""Lenient parsing of hosts, paths and click ids from user-entered and web form URLs.

Spark's `parse_url` rejects a missing scheme, spaces, underscores and non-ASCII hosts, which
would silently drop valid deals from the counts. These patterns accept any string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from crosstally.functions.columns import ColumnOrName, as_column

# Optional prefix before the host: whitespace, "//" with an optional scheme, and user info.
_SCHEME_USERINFO_PATTERN = (
    r"\A\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)*+"
)
# The host: a bracketed IPv6 address, or the text up to a port, path, query, fragment or space.
# Whitespace is listed explicitly because a character class with \s is several times slower in Java.
_HOST_PATTERN = r"(\[[^\]]*+\]|[^/?#: \t\n\x0B\f\r]*+)"
# A leading `www.` or `m.` (unless it is the entire host), or the trailing dot of an FQDN.
_HOST_AFFIX_PATTERN = r"\A(?:www|m)\.(?!\z)|\.\z"


def _extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def url_host(url: ColumnOrName) -> Column:
    """Extract the raw host without user info or port; null if there is no host."""
    return _extract_or_null(url, _SCHEME_USERINFO_PATTERN + _HOST_PATTERN)


def canonical_host(hostname: ColumnOrName) -> Column:
    """Lowercase the host and strip one trailing dot and one leading `www.` or `m.`."""
    locale_invariant_lower = lower(collate(hostname, "UNICODE")).cast("string")
    return nullif(
        regexp_replace(locale_invariant_lower, _HOST_AFFIX_PATTERN, ""), lit("")
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path without the query string or fragment; null if there is no path."""
    return _extract_or_null(
        url, _SCHEME_USERINFO_PATTERN + _HOST_PATTERN + r"[^/?#]*+(/[^?#]*+)", 2
    )


def site_section(url: ColumnOrName) -> Column:
    """Extract the first path segment, such as `/pricing`; null if there is no path."""
    return _extract_or_null(
        url, _SCHEME_USERINFO_PATTERN + _HOST_PATTERN + r"[^/?#]*+(/[^/?#]*+)", 2
    )


def bare_path(page_path: ColumnOrName) -> Column:
    """Strip the query string and fragment from a page path."""
    return substring_index(substring_index(page_path, "?", 1), "#", 1)


def may_contain_click_id(url: ColumnOrName) -> Column:
    """Build a cheap pushdown prefilter that is true whenever `click_id_in` would find an id."""
    return as_column(url).contains("gclid=")


def click_id_in(url: ColumnOrName) -> Column:
    """Extract the first `gclid` parameter without URL-decoding it; null if absent or empty."""
    return _extract_or_null(url, r"[?&]gclid=([^&#]*)")
