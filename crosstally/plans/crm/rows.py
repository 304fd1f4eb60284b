"""Shared expressions and filters for a CRM row's traffic source, site and conversion status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnull

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.urls import url_host
from crosstally.operators.projections import with_column_evaluated_once

# The traffic tag (`utm_source`) of paid search deals.
PAID_SOURCE = "adwords"
# The initial and terminal deal stages.
NEW, WON, LOST = "new", "won", "lost"

SITE_DAY_KEYS = ["hostname", "date"]


def is_paid(paid_source: str = PAID_SOURCE) -> Column:
    """Return true if the row's traffic tag exactly matches `paid_source`."""
    return col("utm_source") == paid_source


def lacks_click_id() -> Column:
    """Return true if the click id is null. Placeholders such as `0` do not count as missing."""
    return isnull("click_id")


def was_sent() -> Column:
    """Return true if the CRM marked the change as sent to the other systems, otherwise false."""
    return null_as_false(col("conversion_sent") == "yes")


def ever_won() -> Column:
    """Return an aggregate expression that is true if any row is in the won stage."""
    return bool_or(null_as_false(col("current_stage") == WON))


def with_hostname(crm: DataFrame, hostname: Column | None = None) -> DataFrame:
    """Add a `hostname` column, defaulting to the host of the landing URL."""
    return with_column_evaluated_once(
        crm, "hostname", url_host("url") if hostname is None else hostname
    )


def get_site_rows(crm: DataFrame, hostname: Column | None = None) -> DataFrame:
    """Add `hostname` and keep the rows with a non-null hostname and date."""
    return with_hostname(crm, hostname).filter(all_not_null(*SITE_DAY_KEYS))


def get_paid_site_rows(crm: DataFrame, paid_source: str = PAID_SOURCE) -> DataFrame:
    """Return paid rows with a non-null hostname and date. These are the input to reconciliation."""
    return get_site_rows(crm.filter(is_paid(paid_source)))
