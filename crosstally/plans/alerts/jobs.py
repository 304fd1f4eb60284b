"""Write alerts to the outbox table for delivery by an external mailer.

The outbox is partitioned by run date and kind. Each job overwrites its own partition, so a rerun
creates no duplicate messages and removes alerts that no longer apply.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crosstally.plans.alerts import messages, volume
from crosstally.plans.alerts.gaps import filter_flagged_site_days
from crosstally.plans.alerts.messages import AlertSettings
from crosstally.plans.reconciliation.jobs import STATISTICS
from crosstally.sources.scratch import materialize
from crosstally.sources.tables import TableSpec, partition_by_column
from crosstally.sources.warehouse import Warehouse

OUTBOX = TableSpec(
    "outbox",
    {
        "as_of": "date",
        "kind": "string",
        "recipient": "string",
        "figure": "double",
        "sender": "string",
        "subject": "string",
        "body_html": "string",
    },
    [partition_by_column("as_of"), partition_by_column("kind", "string")],
)
DIGEST_PAGES = TableSpec(
    "digest_pages",
    {
        "as_of": "date",
        "page": "bigint",
        "page_rows": "bigint",
        "crm_deals": "bigint",
        "flagged_rows": "bigint",
        "body_html": "string",
    },
    [partition_by_column("as_of")],
    rebalance=False,
)
DIGEST, VOLUME_DROP = "digest", "volume_drop"
DEFAULT_SETTINGS = AlertSettings()


def post_digest(
    warehouse: Warehouse,
    recipients: DataFrame,
    run_date: date,
    settings: AlertSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a digest of the stored statistics to the outbox and return all flagged rows.

    All flagged rows are written to `digest_pages` before the message that references them.
    Both are written even if nothing is flagged, so a missing digest means the job did not run.
    """
    flagged = filter_flagged_site_days(
        warehouse.table(STATISTICS).read(), settings.tolerance
    )
    pages = messages.digest_pages(flagged, run_date, settings.rows_per_page)
    warehouse.table(DIGEST_PAGES).replace_partitions(pages, [run_date])
    pages_location = f"{DIGEST_PAGES.name}/as_of={run_date} of the warehouse"
    digest = messages.digest(
        flagged, run_date, settings.max_digest_rows, pages_location
    )
    _write_to_outbox(
        warehouse,
        messages.expand_recipients(digest, recipients, settings),
        run_date,
        DIGEST,
    )
    return flagged


def post_volume_alert(
    warehouse: Warehouse,
    crm: DataFrame,
    recipients: DataFrame,
    run_date: date,
    settings: AlertSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check yesterday's CRM volume, write an alert only if it dropped, and return the result."""
    check = volume.with_status(
        volume.count_last_two_days(crm, run_date), settings.volume_threshold
    )
    check = materialize(messages.with_volume_message(check))
    alert = messages.render_volume_alert(check)
    _write_to_outbox(
        warehouse,
        messages.expand_recipients(alert, recipients, settings),
        run_date,
        VOLUME_DROP,
    )
    return check


def _write_to_outbox(
    warehouse: Warehouse, messages_df: DataFrame, run_date: date, kind: str
) -> None:
    outbox_df = messages_df.withColumns({"as_of": lit(run_date), "kind": lit(kind)})
    warehouse.table(OUTBOX).replace_partitions(outbox_df, [(run_date, kind)])
