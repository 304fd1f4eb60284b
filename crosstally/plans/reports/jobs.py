"""Report jobs. Each writes its results and records the inputs it could not report on."""

from pyspark.sql import DataFrame

from crosstally.plans.reports.saved import execute_requests, invalid_requests
from crosstally.plans.reports.views import (
    ReportRequest,
    build_multi_view_report,
    find_missing_views,
)
from crosstally.sources.tables import TableSpec
from crosstally.sources.warehouse import Warehouse

VIEW_REPORT = TableSpec("view_report")
VIEWS_NOT_IN_REPORT = TableSpec("views_not_in_report", {"view_id": "string"})
REQUEST_ANSWERS = TableSpec("request_answers")
INVALID_REQUESTS = TableSpec(
    "invalid_requests", {"request_id": "bigint", "fault": "string"}
)


def run_view_report(
    warehouse: Warehouse, hits: DataFrame, registry: DataFrame, request: ReportRequest
) -> DataFrame:
    """Run one report across all registered views and record the views that returned no rows."""
    table = warehouse.table(VIEW_REPORT)
    table.replace(build_multi_view_report(hits, registry, request))
    report = table.read()
    warehouse.table(VIEWS_NOT_IN_REPORT).replace(find_missing_views(registry, report))
    return report.select(*request.dimensions, *request.metrics)


def run_saved_requests(
    warehouse: Warehouse, requests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Execute every valid saved request and record the invalid ones with their failure reason."""
    warehouse.table(INVALID_REQUESTS).replace(invalid_requests(requests))
    results_table = warehouse.table(REQUEST_ANSWERS)
    results_table.replace(execute_requests(requests, hits))
    return results_table.read()
