"""Find form submissions with no matching deal opening in the CRM.

Deal openings are pre-aggregated to the first and last timestamp per client id and clock hour. This
avoids a many-to-many join explosion for client ids with many submissions and deals.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.dates import timestamp_to_date, hour_start
from crosstally.functions.ids import is_captured
from crosstally.operators.joins import lookup_join
from crosstally.plans.crm.rows import NEW

_HOUR = timedelta(hours=1)
_SUBMISSION_COLUMNS = ["hit_id", "hostname", "client_id", "source_medium", "hit_time"]


def find_unmatched_submissions(hits: DataFrame, crm: DataFrame) -> DataFrame:
    """Return form submissions whose client id opened no deal within an hour before or after.

    `reason` is `no_client_id` if no client id was captured, `opening_missing` if the CRM has other
    rows for the same client id and lead date, and `no_deal` otherwise.
    """
    hit_time = col("hit_time")
    submissions = (
        hits.filter(
            (col("event_category") == "form") & (col("event_action") == "submit")
        )
        .select(*_SUBMISSION_COLUMNS)
        .distinct()
        .withColumns(
            {"hour": hour_start(hit_time), "lead_date": timestamp_to_date(hit_time)}
        )
    )
    leads = crm.withColumnRenamed("google_client_id", "client_id").filter(
        is_captured("client_id")
    )
    hour = lit(_HOUR)
    is_matched = (col("last_so_far") >= hit_time - hour) | (
        col("first_to_come") <= hit_time + hour
    )
    joined = lookup_join(
        submissions, _get_nearest_openings_by_hour(leads), ["client_id", "hour"]
    )
    unmatched = joined.filter(~null_as_false(is_matched))

    join_keys = ["client_id", "lead_date"]
    lead_days = leads.select(*join_keys).distinct().withColumn("has_lead", lit(True))
    reason = (
        when(~null_as_false(is_captured("client_id")), "no_client_id")
        .when(col("has_lead"), "opening_missing")
        .otherwise("no_deal")
    )
    return lookup_join(unmatched, lead_days, join_keys).select(
        *_SUBMISSION_COLUMNS, reason.alias("reason")
    )


def _get_nearest_openings_by_hour(leads: DataFrame) -> DataFrame:
    """Aggregate deal opening times by client id and hour.

    `last_so_far` is the latest opening in that hour or the previous one. `first_to_come` is the
    earliest opening in that hour or the next one.
    """
    opened_at = col("changed_at")
    hour_offset = col("shift")
    return (
        leads.filter((col("current_stage") == NEW) & all_not_null(opened_at))
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .groupBy(
            "client_id",
            (hour_start(opened_at) + hour_offset * lit(_HOUR)).alias("hour"),
        )
        .agg(
            F.max(when(hour_offset >= 0, opened_at)).alias("last_so_far"),
            F.min(when(hour_offset <= 0, opened_at)).alias("first_to_come"),
        )
    )
