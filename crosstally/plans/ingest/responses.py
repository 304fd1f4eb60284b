"""Parse and validate raw responses from the reporting service, and extract their rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_size,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_replace,
    size,
    when,
)

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.dates import parse_day
from crosstally.functions.numbers import coalesce_zero, parse_count, sum_or_zero
from crosstally.operators.joins import lookup_join
from crosstally.operators.projections import with_column_evaluated_once
from crosstally.plans.reports.views import get_registered_views

# Maps each analytics table column to its field name in the reporting service.
REPORT_FIELDS = {
    "date": "ga:date",
    "hostname": "ga:hostname",
    "event_action": "ga:eventAction",
    "event_label": "ga:eventLabel",
    "adwords_customer_id": "ga:adwordsCustomerID",
    "adwords_campaign_id": "ga:adwordsCampaignID",
    "adwords_ad_group_id": "ga:adwordsAdGroupID",
    "adwords_creative_id": "ga:adwordsCreativeID",
    "total_events": "ga:totalEvents",
}
# A report covers one view and day. It can span several files.
REPORT_KEYS = ["view_id", "report_date"]

_BODY_SCHEMA = "struct<columns: array<string>, rows: array<array<string>>, end: string>"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Captures the text since the previous match (group 1) and the next numeric JSON value (group 2).
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?!\s*+:)'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_responses(files: DataFrame) -> DataFrame:
    """Parse each file into `columns` and `rows`, or an `error` if unusable. Supports streaming."""
    # Quote numbers before parsing, because Spark would reformat a value such as 1.50.
    quoted_body = regexp_replace("body", _NEXT_NUMBER_PATTERN, '$1"$2"')
    # Spark stops reading after the first JSON value. To verify that the body is exactly one value,
    # wrap it in an array with a random sentinel and check that the sentinel is the second element.
    sentinel = uuid.uuid4().hex
    wrapped = concat(
        lit('{"bodies": ['), quoted_body, lit(f', {{"end": "{sentinel}"}}]}}')
    )
    schema = f"bodies array<{_BODY_SCHEMA}>, corrupt string"
    parsed = with_column_evaluated_once(
        files, "json", from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )

    body = get("json.bodies", 0)
    is_well_formed = null_as_false(
        col("json.corrupt").isNull()
        & (get("json.bodies", 1)["end"] == sentinel)
        & _are_strings(body["columns"])
        & forall(body["rows"], isnotnull)
    )
    status = col("http_status")
    service_message = get_json_object("body", "$.error.message")
    error = (
        when(status.isNull(), "no response")
        .when(status != 200, concat_ws(" ", lit("HTTP"), status, service_message))
        .when(~is_well_formed, "the body is not a complete report")
    )
    payload_cols = [
        when(isnull("error"), body[field]).alias(field) for field in ("columns", "rows")
    ]
    validated = parsed.withColumn("error", error)
    return validated.select(
        "file_id", *REPORT_KEYS, "http_status", "error", *payload_cols
    )


def _are_strings(names: Column) -> Column:
    """Check that names are strings. The parser coerces types, so recheck ambiguous ones as JSON."""
    all_unambiguous = forall(
        names, lambda name: ~name.rlike(r"\A(?:[-0-9\[{]|true\z|false\z)")
    )
    columns_json = get_json_object("body", "$.columns")
    return when(all_unambiguous, True).otherwise(
        columns_json.rlike(rf"\A\[(?:{_STRING_PATTERN},?)*+\]\z")
    )


def get_unusable_files(responses: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with their view, day and error."""
    return responses.filter(all_not_null("error")).select(
        "file_id", *REPORT_KEYS, "error"
    )


def skipped_reports(responses: DataFrame) -> DataFrame:
    """Return the reports with an unusable file, each with the error of the first such file."""
    first_error = min_by("error", "file_id").alias("error")
    return get_unusable_files(responses).groupBy(*REPORT_KEYS).agg(first_error)


def filter_complete_reports(
    responses: DataFrame, skipped: DataFrame | None = None
) -> DataFrame:
    """Keep the files of reports with no unusable file. A partial report would look like lost deals.

    Pass the `skipped` reports if there may be unusable files outside `responses`.
    """
    skipped = skipped_reports(responses) if skipped is None else skipped
    return lookup_join(
        responses, skipped.select(*REPORT_KEYS), REPORT_KEYS, "left_anti"
    )


def extract_report_rows(responses: DataFrame) -> DataFrame:
    """Explode usable files into report rows, selecting values by column name as raw strings."""
    positions = array(
        *(array_position("columns", field) for field in REPORT_FIELDS.values())
    )
    exploded = responses.withColumn("positions", positions).withColumn(
        "row", explode("rows")
    )
    value_cols = [
        get("row", col("positions")[index].cast("int") - 1).alias(name)
        for index, name in enumerate(REPORT_FIELDS)
    ]
    return exploded.select("file_id", *REPORT_KEYS, *value_cols)


def _parse_typed_columns() -> dict[str, Column]:
    return {"date": parse_day("date"), "total_events": parse_count("total_events")}


def get_valid_rows(report_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return rows with a valid date and count, selecting the analytics columns plus `keep`."""
    typed_cols = _parse_typed_columns()
    return (
        report_rows.withColumns(typed_cols)
        .filter(all_not_null(*typed_cols))
        .select(*REPORT_FIELDS, *keep)
    )


def get_rejected_rows(report_rows: DataFrame) -> DataFrame:
    """Return rows with an invalid date or count, unchanged except for an added `fault` column."""
    typed_cols = _parse_typed_columns()
    reason = when(typed_cols["date"].isNull(), "bad_date").otherwise("bad_count")
    return report_rows.filter(~all_not_null(*typed_cols.values())).withColumn(
        "fault", reason
    )


def find_reports_to_refetch(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return registered views and report days with no complete, non-empty report, plus `reason`."""
    report_days = files.agg(collect_set("report_date")).scalar()
    expected = get_registered_views(registry).withColumn("days", report_days)
    expected = expected.select("view_id", explode("days").alias("report_date"))
    received = (
        parse_responses(files)
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("files"),
            count("error").alias("bad_files"),
            bool_or(~col("http_status").eqNullSafe(200)).alias("fetch_failed"),
            sum_or_zero(array_size("rows")).alias("row_count"),
        )
    )
    reason = (
        when(isnull("files"), "not_fetched")
        .when(col("fetch_failed"), "fetch_failed")
        .when(col("bad_files") > 0, "unreadable")
        .when(col("row_count") == 0, "empty")
    )
    count_cols = [coalesce_zero(name).alias(name) for name in ("files", "bad_files")]
    return (
        expected.join(received, REPORT_KEYS, "left")
        .select(*REPORT_KEYS, reason.alias("reason"), *count_cols)
        .filter(all_not_null("reason"))
    )


def detect_column_drift(responses: DataFrame) -> DataFrame:
    """Count the usable files and rows affected by each missing, duplicate or unknown `field` per view.

    Schema drift does not fail a load, but rows without a hostname, for example, map to no site.
    """
    expected_fields = lit(list(REPORT_FIELDS.values()))

    def is_duplicate(field: Column) -> Column:
        return size("columns") - size(array_remove("columns", field)) > 1

    drift_cols = {
        "missing": array_except(expected_fields, "columns"),
        "repeated": F.filter(expected_fields, is_duplicate),
        "unknown": array_except("columns", expected_fields),
    }
    return (
        responses.withColumns({**drift_cols, "row_count": array_size("rows")})
        .unpivot([*REPORT_KEYS, "row_count"], list(drift_cols), "fault", "fields")
        .withColumn("field", explode("fields"))
        .groupBy("view_id", "field", "fault")
        .agg(
            count("*").alias("files"),
            sum_or_zero("row_count").alias("row_count"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )
