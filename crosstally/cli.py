"""CLI for batch jobs on a persistent warehouse, streaming jobs and named queries."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from crosstally import Feeds, Warehouse
from crosstally.catalog import get_named_queries
from crosstally.functions.columns import all_of
from crosstally.functions.dates import subtract_days, timestamp_ntz_literal, parse_day
from crosstally.operators.joins import union_by_name
from crosstally.plans.ads.jobs import (
    AD_FIGURES,
    insert_missing_ad_stats,
    merge_restatements,
)
from crosstally.plans.alerts.jobs import post_digest, post_volume_alert
from crosstally.plans.alerts.messages import AlertSettings
from crosstally.plans.crm.jobs import DEALS, export_unsent_conversions, load_batch
from crosstally.plans.crm.rows import PAID_SOURCE
from crosstally.plans.daily.jobs import backfill, rebuild, run_day
from crosstally.plans.estimates.jobs import refresh_deal_sketches, replace_deal_sketches
from crosstally.plans.ingest import jobs as ingest
from crosstally.plans.quality import jobs as quality
from crosstally.plans.reconciliation.jobs import (
    refresh_site_days,
    replace_history,
    replace_statistics,
)
from crosstally.plans.reconciliation.statistics import reconcile, reconcile_legacy
from crosstally.plans.reports.jobs import run_saved_requests, run_view_report
from crosstally.plans.reports.views import ReportRequest
from crosstally.session import get_session
from crosstally.streaming import (
    ad_restatements,
    conversion_totals,
    deal_states,
    hourly_comparison,
    report_files,
    untracked_changes,
    view_silences,
    volume_alerts,
)
from crosstally.streaming.runner import StreamRunner, await_streams

Job = Callable[[Feeds, Warehouse, Namespace], None]

SINGLE_FEED_STREAMS = {
    "report-files": report_files,
    "conversion-totals": conversion_totals,
    "volume-alerts": volume_alerts,
    "view-silences": view_silences,
    "deal-states": deal_states,
    "ad-restatements": ad_restatements,
}
TWO_FEED_STREAMS = {
    "hourly-comparison": hourly_comparison,
    "untracked-changes": untracked_changes,
}
ANALYTICS_TABLES = {
    "loaded": ingest.ANALYTICS,
    "repaired": quality.REPAIRED_ANALYTICS,
    "streamed": report_files.STREAMED_ANALYTICS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Job failures propagate, so the process exits with a non-zero code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crosstally").setLevel(logging.INFO)
    options.run(options)


def _init(feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Create the analytics table from the analytics history."""
    ingest.create_analytics_table(warehouse, feeds.analytics)


def _daily(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Load and reconcile yesterday's data, then post the digest and any volume alert."""
    job_args = options.paid_tag, _build_conversion_filter(options), options.keep_history
    run_day(
        warehouse, feeds, options.run_date, _build_alert_settings(options), *job_args
    )


def _backfill(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Backfill a range of daily runs without alerting, preserving statistics for other dates."""
    run_range = options.first_run, options.last_run
    backfill(
        warehouse,
        feeds,
        *run_range,
        options.paid_tag,
        _build_conversion_filter(options),
    )


def _rebuild(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild analytics and statistics from history, report files and hits in a date range."""
    period = options.first_day, options.last_day
    rebuild(
        warehouse, feeds, *period, options.paid_tag, _build_conversion_filter(options)
    )


def _load(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Load yesterday's conversions into the analytics table."""
    conversion_filter = _build_conversion_filter(options)
    ingest.load_yesterday(
        warehouse, feeds.hits, feeds.views, options.run_date, conversion_filter
    )


def _catch_up(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Load all earlier dates that are missing from the analytics table."""
    ingest.catch_up(
        warehouse,
        feeds.hits,
        feeds.views,
        options.run_date,
        _build_conversion_filter(options),
    )


def _reload(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Reload a date range to pick up late-arriving hits."""
    period = options.first_day, options.last_day
    ingest.reload_period(
        warehouse, feeds.hits, feeds.views, *period, _build_conversion_filter(options)
    )


def _load_reports(feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Append report files that have not yet been loaded to the analytics table."""
    ingest.load_responses(warehouse, feeds.report_files)


def _load_crm(feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Append the CRM export to its table as one batch. Not idempotent: reruns append it again."""
    load_batch(warehouse, feeds.raw("crm_export"))


def _reconcile(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the statistics table with a full reconciliation, or refresh it incrementally."""
    analytics = _read_analytics(warehouse, options)
    ads = warehouse.table(AD_FIGURES).read() if options.restated else feeds.ads
    if options.since:
        crm_updates = _read_crm_since(feeds, options.since)
        refresh_site_days(
            warehouse, crm_updates, feeds.crm, analytics, ads, options.paid_tag
        )
    else:
        replace_statistics(
            warehouse, reconcile(feeds.crm, analytics, ads, None, options.paid_tag)
        )


def _revisions(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Store the full revision history of each site-day's statistics."""
    replace_history(warehouse, feeds, _read_analytics(warehouse, options))


def _reconcile_legacy(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the statistics table using the legacy matching logic."""
    analytics = warehouse.table(ingest.ANALYTICS).read()
    day = subtract_days(options.run_date)
    replace_statistics(
        warehouse, reconcile_legacy(feeds.crm, analytics, feeds.ads, day)
    )


def _digest(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Post the digest of the stored statistics."""
    post_digest(
        warehouse, feeds.recipients, options.run_date, _build_alert_settings(options)
    )


def _check_volume(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Post an alert if yesterday's CRM export volume dropped."""
    settings = _build_alert_settings(options)
    post_volume_alert(
        warehouse, feeds.crm, feeds.recipients, options.run_date, settings
    )


def _report(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Store one traffic report for all registered views."""
    period = options.first_day, options.last_day
    request = ReportRequest(
        *period,
        options.dimensions,
        options.metrics,
        _build_equality_filter(options.where),
    )
    run_view_report(warehouse, feeds.hits, feeds.views, request)


def _saved_reports(feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Run all saved report requests and store the results."""
    run_saved_requests(warehouse, feeds.requests, feeds.hits)


def _merge_restatements(feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Merge new reports and restatements into the stored ad stats."""
    insert_missing_ad_stats(warehouse, feeds.ads)
    merge_restatements(warehouse, feeds.restatements)


def _validate(feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Split the CRM export and the hits into clean and quarantined rows."""
    quality.split_crm(warehouse, feeds.raw("crm_export"))
    quality.split_hits(warehouse, feeds.raw("web_hits"), feeds.views)


def _repair(_feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Write a copy of the analytics table with duplicate daily loads removed."""
    quality.repair_double_loads(warehouse, warehouse.table(ingest.ANALYTICS).read())


def _compact_deals(_feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Compact the stored batches of deal states into one row per deal."""
    warehouse.table(DEALS).compact()


def _sketch_deals(feeds: Feeds, warehouse: Warehouse, options: Namespace) -> None:
    """Store or refresh the daily sketches used for approximate distinct deal counts."""
    if options.since:
        refresh_deal_sketches(
            warehouse, _read_crm_since(feeds, options.since), feeds.crm
        )
    else:
        replace_deal_sketches(warehouse, feeds.crm)


def _export_unsent(feeds: Feeds, warehouse: Warehouse, _: Namespace) -> None:
    """Export a CSV of the conversions that were never sent to the ad platform."""
    export_unsent_conversions(warehouse, feeds.crm)


def _stream(
    start: Callable, feeds: Feeds, warehouse: Warehouse, options: Namespace
) -> None:
    kwargs = {"since": options.since} if "since" in options else {}
    await_streams(start(StreamRunner(warehouse, options.interval), feeds, **kwargs))


def _run_job(job: Job, options: Namespace) -> None:
    spark = get_session()
    feeds = Feeds(spark, options.feeds, dict(options.table))
    job(feeds, Warehouse(spark, options.warehouse), options)


def _run_query(options: Namespace) -> None:
    query = get_named_queries()[options.name]
    result_df = query(
        get_session(), options.feeds, **_parse_query_arguments(query, options.set)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list_queries(_: Namespace) -> None:
    def format_line(name: str, query: Callable) -> str:
        defaults = "".join(
            f" [{key}={value}]"
            for key, value in _get_configurable_params(query).items()
        )
        return f"{name:28}{_get_doc_summary(query)}{defaults}\n"

    print("".join(format_line(*entry) for entry in get_named_queries().items()), end="")


def _get_configurable_params(query: Callable) -> dict[str, object]:
    """Return the query parameters that can be set from the CLI, mapped to their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        p.name: p.default for p in parameters if isinstance(p.default, date | int | str)
    }


def _parse_query_arguments(
    query: Callable, args: Sequence[tuple[str, str]]
) -> dict[str, object]:
    types = {
        name: type(default) for name, default in _get_configurable_params(query).items()
    }
    if unknown := [name for name, _ in args if name not in types]:
        raise SystemExit(f"{query.__name__} takes {list(types)}, not {unknown}")
    return {
        name: getattr(types[name], "fromisoformat", types[name])(text)
        for name, text in args
    }


def _read_crm_since(feeds: Feeds, since: datetime) -> DataFrame:
    return feeds.crm.filter(col("exported_at") >= timestamp_ntz_literal(since))


def _build_alert_settings(options: Namespace) -> AlertSettings:
    return AlertSettings(
        *(getattr(options, field.name) for field in fields(AlertSettings))
    )


def _read_analytics(warehouse: Warehouse, options: Namespace) -> DataFrame:
    table_specs = [
        spec for name, spec in ANALYTICS_TABLES.items() if name in options.analytics
    ]
    return union_by_name(*(warehouse.table(spec).read() for spec in table_specs))


def _build_conversion_filter(options: Namespace) -> Column | None:
    return _build_equality_filter(options.conversion) if options.conversion else None


def _build_equality_filter(column_values: Sequence[tuple[str, str]]) -> Column:
    """Build an equality filter on hits. `date` is parsed first, so either date format matches."""
    return all_of(
        (
            parse_day(name) == parse_day(lit(value))
            if name == "date"
            else col(name) == value
        )
        for name, value in column_values
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _add_key_value_option(
    parser: ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="crosstally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(
        name: str, job: Job, *date_flags: str, summary: str | None = None
    ) -> ArgumentParser:
        summary = summary or _get_doc_summary(job)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("--feeds", help="folder with the input feeds")
        _add_key_value_option(
            command, "--table", "FEED=TABLE", "read a feed from the catalog instead"
        )
        command.add_argument(
            "--warehouse", required=True, help="folder for the stored tables"
        )
        for flag in date_flags:
            command.add_argument(
                flag, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
            )
        command.set_defaults(run=partial(_run_job, job))
        return command

    add_job("init", _init)
    for name, job in {
        "daily": _daily,
        "digest": _digest,
        "check-volume": _check_volume,
    }.items():
        alert_parser = add_job(name, job, "--run-date")
        for field in fields(AlertSettings):
            flag, default = f"--{field.name.replace('_', '-')}", field.default
            alert_parser.add_argument(
                flag, type=field.type, default=default, help=f"default: {default}"
            )
    history_help = "replace only yesterday in the statistics table"
    subparsers.choices["daily"].add_argument(
        "--keep-history", action="store_true", help=history_help
    )
    add_job("backfill", _backfill, "--first-run", "--last-run")
    add_job("rebuild", _rebuild, "--first-day", "--last-day")

    add_job("load", _load, "--run-date")
    add_job("catch-up", _catch_up, "--run-date")
    add_job("reload", _reload, "--first-day", "--last-day")
    add_job("load-reports", _load_reports)
    add_job("load-crm", _load_crm)

    reconcile_parser = add_job("reconcile", _reconcile)
    since_help = "refresh only what the CRM rows exported since this time touch"
    reconcile_parser.add_argument(
        "--since", type=datetime.fromisoformat, help=since_help
    )
    reconcile_parser.add_argument(
        "--restated", action="store_true", help="use the corrected ad figures"
    )
    add_job("reconcile-legacy", _reconcile_legacy, "--run-date")
    for command in (reconcile_parser, add_job("revisions", _revisions)):
        kwargs = {"choices": ANALYTICS_TABLES, "default": ["loaded"], "nargs": "+"}
        command.add_argument(
            "--analytics", help="the analytics tables to read together", **kwargs
        )

    for name in ("daily", "backfill", "rebuild", "reconcile"):
        paid_tag_help = f"the traffic tag of paid CRM rows; default: {PAID_SOURCE}"
        subparsers.choices[name].add_argument(
            "--paid-tag", default=PAID_SOURCE, help=paid_tag_help
        )
    for name in ("daily", "backfill", "rebuild", "load", "catch-up", "reload"):
        conversion_help = "what makes a hit a paid conversion, in place of the usual category and channel"
        _add_key_value_option(
            subparsers.choices[name], "--conversion", "COLUMN=VALUE", conversion_help
        )

    report_parser = add_job("report", _report, "--first-day", "--last-day")
    report_parser.add_argument("--dimensions", nargs="*", default=[], metavar="COLUMN")
    report_parser.add_argument("--metrics", nargs="+", required=True, metavar="COLUMN")
    _add_key_value_option(
        report_parser, "--where", "COLUMN=VALUE", "count only the hits with this value"
    )
    add_job("saved-reports", _saved_reports)

    add_job("merge-restatements", _merge_restatements)
    add_job("validate", _validate)
    add_job("repair", _repair)
    add_job("compact-deals", _compact_deals)
    sketch_parser = add_job("sketch-deals", _sketch_deals)
    sketch_parser.add_argument("--since", type=datetime.fromisoformat, help=since_help)
    add_job("export-unsent", _export_unsent)

    for name, module in (SINGLE_FEED_STREAMS | TWO_FEED_STREAMS).items():
        stream_parser = add_job(
            f"stream-{name}",
            partial(_stream, module.start),
            summary=_get_doc_summary(module),
        )
        stream_parser.add_argument(
            "--interval", help="keep running, e.g. every '5 minutes'"
        )
        if name in TWO_FEED_STREAMS:
            start_help = "when both feeds began"
            stream_parser.add_argument(
                "--since", required=True, type=datetime.fromisoformat, help=start_help
            )

    query_parser = subparsers.add_parser("query", help="Run a named query.")
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--feeds", required=True, help="folder with the input feeds"
    )
    _add_key_value_option(
        query_parser, "--set", "PARAMETER=VALUE", "change a default that `list` shows"
    )
    query_parser.add_argument(
        "--output", help="new folder for all rows; without it, the first are shown"
    )
    query_parser.set_defaults(run=_run_query)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        run=_list_queries
    )
    return parser
