"""Schema definitions and validation for the input feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crosstally.functions.columns import quoted

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


class SchemaError(ValueError):
    """Raised when a DataFrame does not match the declared schema of its feed or table."""


WEB_HITS = {
    "hit_id": "bigint",
    "view_id": "string",
    "date": "string",
    "hostname": "string",
    "event_category": "string",
    "event_action": "string",
    "event_label": "string",
    "source_medium": "string",
    "adwords_customer_id": "string",
    "adwords_campaign_id": "string",
    "adwords_ad_group_id": "string",
    "adwords_creative_id": "string",
    "total_events": "string",
    "event_value": "string",
    "client_id": "string",
    "page_path": "string",
    "device_category": "string",
    "hit_time": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

CRM_EXPORT = {
    "deal_id": "string",
    "date": "date",
    "lead_date": "date",
    "source": "string",
    "utm_source": "string",
    "google_client_id": "string",
    "click_id": "string",
    "url": "string",
    "previous_stage": "string",
    "current_stage": "string",
    "conversion_sent": "string",
    "property_id": "string",
    "changed_at": "timestamp_ntz",
    "exported_at": "timestamp_ntz",
}

AD_STATS = {
    "date": "date",
    "external_customer_id": "string",
    "campaign_id": "string",
    "ad_group_id": "string",
    "creative_id": "string",
    "impressions": "bigint",
    "ad_clicks": "bigint",
    "cost_micros": "bigint",
    "conversions": "double",
}

AD_RESTATEMENTS = {
    "restatement_id": "bigint",
    **AD_STATS,
    "restated_at": "timestamp_ntz",
}

ANALYTICS_HISTORY = {
    "date": "date",
    "hostname": "string",
    "event_action": "string",
    "event_label": "string",
    "adwords_customer_id": "string",
    "adwords_campaign_id": "string",
    "adwords_ad_group_id": "string",
    "adwords_creative_id": "string",
    "total_events": "bigint",
}

REPORT_FILES = {
    "file_id": "bigint",
    "view_id": "string",
    "report_date": "date",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

REPORT_REQUESTS = {
    "request_id": "bigint",
    "view_id": "string",
    "start_date": "date",
    "end_date": "date",
    "dimension_names": "array<string>",
    "metric_names": "array<string>",
    "filters": "array<struct<field:string,expected:string>>",
}

VIEW_REGISTRY = {"view_id": "string", "property_id": "string", "view_name": "string"}

ALERT_RECIPIENTS = {"email": "string", "team": "string"}

FEEDS: Mapping[str, Columns] = {
    "web_hits": WEB_HITS,
    "crm_export": CRM_EXPORT,
    "ad_stats": AD_STATS,
    "ad_restatements": AD_RESTATEMENTS,
    "analytics_history": ANALYTICS_HISTORY,
    "report_files": REPORT_FILES,
    "report_requests": REPORT_REQUESTS,
    "view_registry": VIEW_REGISTRY,
    "alert_recipients": ALERT_RECIPIENTS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, columns: Columns, source: str) -> DataFrame:
    """Return `df` unchanged, or raise if a declared column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in columns.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df
