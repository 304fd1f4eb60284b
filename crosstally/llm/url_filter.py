"""URL filtering with a domain blocklist and a small set of allow/block rules that override it.

The blocklist is matched once against the distinct domains in the corpus, and the result is encoded
in a Bloom filter cascade. Pages are then checked exactly, without a join or shuffle, so host skew
has no effect. No Python runs on the executors.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from crosstally.functions.columns import ColumnOrName, null_as_false
from crosstally.llm.bloom import MAX_BYTES, CascadeTooLargeError, build_cascade
from crosstally.llm.corpus import coalesce_empty
from crosstally.llm.expressions import let
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate advertising, adult, gambling, pharmacy spam and link farm sites.
BLOCKED_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum number of labels in a valid domain name.
_MAX_LABELS = 127

_log = logging.getLogger(__name__)


class UrlRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase ASCII letters.

    Returns an empty string if there is no match.
    """
    return _ascii_lower(regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Check each row of `pages` (`page_id`, `url`) against `rules` and a `blocklist` (`domain`).

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `is_listed`. The longest matching rule
    takes precedence, with ties going to the first. If no rule matches, a page is blocked when its
    host is a blocklisted domain or a subdomain of one, ignoring any username, port or trailing dot.

    A null URL, or one without `://`, has an empty host and path and is allowed. Duplicate rows and
    null ids are handled like any other. Null, empty and duplicate blocklist entries are ignored.

    `max_bytes` limits the size of the cascade, which uses one to three bytes per blocklisted domain
    present in the corpus. Above the limit, this falls back to a join with the same results.
    """
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    flagged = _flag_blocklisted(parsed, blocklist, max_bytes).withColumn(
        "fitting", _most_specific_rule(rules)
    )
    blocklist_verdict = when(col("is_listed"), BLOCK).otherwise(ALLOW)
    verdict = coalesce("fitting.verdict", blocklist_verdict).alias("verdict")
    return flagged.select(
        "page_id", "host", "path", "fitting.rule", verdict, "is_listed"
    )


def build_keyword_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_KEYWORDS
) -> DataFrame:
    """Build a blocklist of page hosts that contain a keyword when split on dots and hyphens."""
    domains = pages.select(_extract_domain(extract_host("url")).alias("domain"))
    keyword_array = array(*map(lit, keywords)).cast("array<string>")
    return domains.filter(
        arrays_overlap(split("domain", "[.-]"), keyword_array)
    ).distinct()


def _flag_blocklisted(
    parsed: DataFrame, blocklist: DataFrame, max_bytes: int
) -> DataFrame:
    keys = _domain_suffixes(col("host"))
    host_keys = parsed.select("host").distinct().withColumn("key", explode(keys))
    blocked_keys = blocklist.select(
        _extract_domain(_ascii_lower(col("domain"))).alias("key")
    )
    blocked_keys = (
        blocked_keys.filter(col("key") != "")
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    corpus_keys = host_keys.select("key").distinct().join(blocked_keys, "key", "left")
    try:
        cascade = build_cascade(
            materialize(corpus_keys.fillna(False)), max_bytes=max_bytes
        )
    except CascadeTooLargeError as error:
        _log.warning("%s, so pages are joined to the listed hosts instead", error)
        blocked_hosts = (
            lookup_join(host_keys, blocked_keys, ["key"], "inner")
            .drop("key")
            .distinct()
        )
        return lookup_join(parsed, blocked_hosts, ["host"]).withColumn(
            "is_listed", null_as_false("is_listed")
        )
    return parsed.withColumn(
        "is_listed", exists(keys, lambda key: cascade.contains(key))
    )


def _most_specific_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _ascii_lower(name: Column) -> Column:
    return translate(name, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_domain(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*+)?\z", "")


def _domain_suffixes(host: Column) -> Column:
    def build_suffixes(domain: Column) -> Column:
        n_labels = least(size(split(domain, r"\.")), lit(_MAX_LABELS))
        return transform(
            sequence(lit(1), n_labels),
            lambda n: call_function("substring_index", domain, lit("."), -n),
        )

    return let(_extract_domain(host), build_suffixes)
