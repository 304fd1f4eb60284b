"""Check each named query against its reference SQL, if any, on sample, messy and empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crosstally.catalog import get_named_queries, get_query_sql
from tests.support.compare import assert_matches_sql

QUERIES = {
    name: query for name, query in get_named_queries().items() if get_query_sql(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since small Spark jobs are latency-bound."""

    def assert_query_matches_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_query_sql(name), data_dir
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = {test.callspec.params["name"] for test in selected_tests}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(assert_query_matches_sql, name)
            for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
