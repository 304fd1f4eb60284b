"""Render alert messages and expand them to one row per recipient."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    first,
    format_string,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from crosstally.functions import html
from crosstally.functions.columns import all_not_null
from crosstally.functions.numbers import coalesce_zero, sum_or_zero
from crosstally.functions.percents import format_percent
from crosstally.operators.joins import union_by_name
from crosstally.operators.ranking import with_global_row_number
from crosstally.plans.alerts.gaps import TOLERANCE, deals_at_stake, absolute_gap
from crosstally.plans.alerts.volume import DROP, THRESHOLD, filter_drops
from crosstally.plans.reconciliation.statistics import STATISTICS_COLUMNS

_DIGEST_TITLE = "Ad conversions that disagree with the CRM"


@dataclass(frozen=True)
class AlertSettings:
    """Alert thresholds and message settings.

    The digest message previews `max_digest_rows` rows; the full digest has `rows_per_page` per page.
    """

    tolerance: float = TOLERANCE
    volume_threshold: float = THRESHOLD
    sender: str = "alerts@crosstally.example"
    subject: str = "Deal tracking alert"
    max_digest_rows: int = 200
    rows_per_page: int = 200


def with_volume_message(checks: DataFrame) -> DataFrame:
    """Add the `message` for each volume check that found a drop; null for the others."""
    message = concat(
        lit("Yesterday's CRM export has "),
        format_percent("diff"),
        lit(" of the rows of the day before. Please check the integration."),
    )
    return checks.withColumn("message", when(col("status") == DROP, message))


def render_volume_alert(check: DataFrame) -> DataFrame:
    """Return a check's `diff` and `message` as `figure` and `body_html`; empty unless it is a drop."""
    return filter_drops(check).select("diff", "message").toDF("figure", "body_html")


def digest(
    flagged: DataFrame, run_date: date, max_rows: int, pages_location: str
) -> DataFrame:
    """Render exactly one digest row with the flagged site-day count (`figure`) and `body_html`.

    The message gives the location of the full digest pages and previews the `max_rows` largest gaps.
    """
    sort_keys = ["calm", "hostname", "date"]
    top_gaps = (
        flagged.withColumn("calm", -absolute_gap()).orderBy(*sort_keys).limit(max_rows)
    )
    preview = top_gaps.agg(
        count("*").alias("shown_rows"),
        _render_sorted_table(*sort_keys).alias("table_html"),
    )
    with_total = preview.withColumn("flagged_rows", flagged.agg(count("*")).scalar())
    summary = format_string(
        "Flagged site-days: %d. All are on the pages in %s. Shown here, widest gap first: %d.",
        *("flagged_rows", html.escape(lit(pages_location)), "shown_rows"),
    )
    heading = _render_heading(lit(_DIGEST_TITLE), run_date)
    body = concat(heading, html.render_element("p", summary), "table_html")
    return with_total.select(col("flagged_rows").cast("double"), body).toDF(
        "figure", "body_html"
    )


def render_digest_tables(flagged: DataFrame, rows_per_page: int) -> DataFrame:
    """Paginate all flagged rows, most deals at stake first, into one `table_html` per `page`.

    Every page but the last has exactly `rows_per_page` rows. Empty input yields one empty page.
    """
    if rows_per_page < 1:
        raise ValueError("A page holds one row at least")
    sort_keys = [F.round(deals_at_stake(), 6).desc(), "hostname", "date"]
    paginated = with_global_row_number(flagged, sort_keys).withColumn(
        "page", ceil(col("place") / rows_per_page)
    )
    first_page = flagged.sparkSession.range(1, 2, 1, 1).toDF("page")
    return (
        union_by_name(paginated, first_page)
        .groupBy("page")
        .agg(
            count("place").alias("page_rows"),
            sum_or_zero("crm_deals").alias("crm_deals"),
            coalesce_zero(F.max("places")).alias("flagged_rows"),
            _render_sorted_table("place").alias("table_html"),
        )
    )


def digest_pages(flagged: DataFrame, run_date: date, rows_per_page: int) -> DataFrame:
    """Render each page from `render_digest_tables` as `body_html` with a heading and run date."""
    page_count = greatest(ceil(col("flagged_rows") / rows_per_page), lit(1))
    title = format_string(f"{_DIGEST_TITLE}, page %d of %d", "page", page_count)
    return render_digest_tables(flagged, rows_per_page).select(
        lit(run_date).alias("as_of"),
        *("page", "page_rows", "crm_deals", "flagged_rows"),
        concat(_render_heading(title, run_date), "table_html").alias("body_html"),
    )


def render_site_digests(flagged: DataFrame, run_date: date) -> DataFrame:
    """Render one digest per site. Each has at most one row per day, so none is truncated."""
    title = concat(lit("Flagged days of "), html.escape("hostname"))
    return flagged.groupBy("hostname").agg(
        count("*").alias("flagged_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        concat(_render_heading(title, run_date), _render_sorted_table("date")).alias(
            "body_html"
        ),
    )


def expand_recipients(
    alert: DataFrame, recipients: DataFrame, settings: AlertSettings
) -> DataFrame:
    """Expand a single-row alert to one message per distinct address; an empty alert yields none."""
    content = alert.agg(first(struct("figure", "body_html"))).scalar()
    emails = recipients.filter(all_not_null("email")).select("email").distinct()
    return (
        emails.withColumn("alert", content)
        .filter(all_not_null("alert"))
        .select(
            col("email").alias("recipient"),
            "alert.figure",
            lit(settings.sender).alias("sender"),
            lit(settings.subject).alias("subject"),
            "alert.body_html",
        )
    )


def _render_heading(title_html: Column, run_date: date) -> Column:
    return concat(
        html.render_element("h2", title_html), lit(f"<p>Run date {run_date}</p>")
    )


def _render_sorted_table(*sort_keys: str) -> Column:
    """Return an aggregate that renders statistics rows as an HTML table sorted by `sort_keys`."""
    row_html = html.render_table_row(list(STATISTICS_COLUMNS)).alias("html")
    row = when(all_not_null(*sort_keys), struct(*sort_keys, row_html))
    return html.table(list(STATISTICS_COLUMNS), sort_array(collect_list(row))["html"])
