import re

import pytest
from pyspark.sql.functions import col

from crosstally.catalog import get_query_sql
from crosstally.llm.bloom import MAX_BYTES, build_cascade
from crosstally.llm.queries import URL_RULES, url_verdicts
from crosstally.llm.url_filter import filter_urls
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import get_explain_output

# Each URL with its expected host, path, rule and verdict when bad.net and bad.org are blocklisted.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("bad.net/x", "", "", None, "allow"),
    ("http://BAD.net?u=http://a.org/", "bad.net", "", None, "block"),
    ("http://me@a.b.bad.net.:80/X#y", "me@a.b.bad.net.:80", "/X", None, "block"),
    ("http://notbad.net/", "notbad.net", "/", None, "allow"),
    ("http://bad.net.Él.de/", "bad.net.Él.de", "/", None, "allow"),
    ("http://bad.org/", "bad.org", "/", "org/", "allow"),
    ("http://bad.org", "bad.org", "", None, "block"),
    ("http://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
    (
        "http://m.example.org/en/12?a",
        "m.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://free-bets.com/fr/", "free-bets.com", "/fr/", "com/fr/", "allow"),
    ("http://com/de/a", "com", "/de/a", "com/de/", "block"),
    ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
    (f"http://{'a.' * 50_000}bad.net", f"{'a.' * 50_000}bad.net", "", None, "block"),
]


@pytest.mark.parametrize("one_in, error_rate", [(2, 0.25), (500, 0.02), (1, 0.02)])
def test_bloom_cascade_is_exact_for_known_keys(spark, one_in, error_rate):
    is_listed = (col("id") % one_in == 0).alias("is_listed")
    keys_df = spark.range(20_000).select(
        col("id").cast("string").alias("key"), is_listed
    )
    cascade = build_cascade(keys_df, error_rate)
    assert keys_df.filter(cascade.contains(col("key")) != col("is_listed")).isEmpty()
    assert (len(cascade.levels) > 1) == (one_in > 1)
    assert sum(len(level.bitmap) for level in cascade.levels) < 3.5 * 20_000 / one_in


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 0])
def test_rules_override_blocklist_with_or_without_cascade(table, max_bytes):
    cases = [*enumerate(CASES), (3, CASES[3]), (None, CASES[4])]
    pages = table([(page_id, case[0]) for page_id, case in cases], "page_id url")
    blocklist = table(
        [("Bad.NET",), ("bad.net",), ("bad.org.",), ("",), (None,)], "domain"
    )
    verdicts = filter_urls(pages, blocklist, URL_RULES, max_bytes).drop("is_listed")
    assert_same_rows(verdicts, [(page_id, *case[1:]) for page_id, case in cases])


def test_filter_urls_handles_empty_pages_and_empty_blocklist(table):
    empty_blocklist = table([], "domain")
    assert filter_urls(table([], "page_id url"), empty_blocklist).collect() == []
    pages = table([(1, "http://a.net/")], "page_id url")
    assert filter_urls(pages, empty_blocklist).first().verdict == "allow"


def test_edge_case_urls_match_sql(spark, table, tmp_path):
    pages = table(enumerate(case[0] for case in CASES), "page_id url")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        url_verdicts(spark, str(tmp_path)), get_query_sql("url_verdicts"), tmp_path
    )


def test_sample_matches_sql_without_joins_shuffles_or_python_udfs(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir)
    assert not re.search("Join|Exchange|Python|Arrow", get_explain_output(verdicts))
    assert_matches_sql(verdicts, get_query_sql("url_verdicts"), sample_dir)
