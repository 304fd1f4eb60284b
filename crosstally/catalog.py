"""Registry of named queries and their reference SQL.

A named query is a function that takes a SparkSession and a data directory. Its reference SQL is in
`sql/<name>.sql` next to its module. The SQL targets DuckDB and favours clarity over speed: the
library never runs it, but the tests validate every query against it.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

NamedQuery = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = [
    "crosstally.plans.daily.queries",
    "crosstally.plans.ingest.queries",
    "crosstally.plans.reports.queries",
    "crosstally.plans.reconciliation.queries",
    "crosstally.plans.alerts.queries",
    "crosstally.plans.ads.queries",
    "crosstally.plans.crm.queries",
    "crosstally.plans.attribution.queries",
    "crosstally.plans.quality.queries",
    "crosstally.plans.estimates.queries",
    "crosstally.plans.models.queries",
    "crosstally.streaming.queries",
    "crosstally.plans.steps.loading",
    "crosstally.plans.steps.reconciling",
    "crosstally.plans.steps.alerting",
]


def get_named_queries() -> dict[str, NamedQuery]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in map(importlib.import_module, QUERY_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(name: str) -> str | None:
    """Return a query's SQL with `{{ other }}` includes expanded, or None if it has no SQL file."""
    return _render_sql_template(name) if name in _find_sql_files() else None


def _render_sql_template(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{_render_sql_template(match[1])})", sql
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
