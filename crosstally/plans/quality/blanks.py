"""Detect fields that a site's integration suddenly stops populating.

The volume check only counts rows, so it does not alert when rows keep arriving with a blank field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    log,
    sqrt,
    struct,
    unix_date,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.ids import null_if_blank
from crosstally.functions.numbers import coalesce_zero

MONITORED_FIELDS = (
    "deal_id",
    "source",
    "utm_source",
    "google_client_id",
    "click_id",
    "url",
)
BASELINE_DAYS = 14
# A spike must exceed both this absolute increase in blank rate and this many standard errors.
MIN_RATE_INCREASE = 0.2
MIN_SCORE = 4.0


def detect_blank_rate_spikes(
    crm: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Return the properties, days and fields whose blank rate is far above the trailing baseline.

    Null, empty and `0` are blank. `score` is the square root of the likelihood-ratio statistic. It
    is comparable to a z-score, but one blank row on a low-volume day cannot inflate it.
    """
    daily_counts = (
        crm.filter(all_not_null("property_id", "date"))
        .groupBy("property_id", "date")
        .agg(
            F.count("*").alias("row_count"),
            *(count_if(null_if_blank(field).isNull()).alias(field) for field in fields),
        )
    )
    property_window = Window.partitionBy("property_id").orderBy(unix_date("date"))
    baseline_window = property_window.rangeBetween(-BASELINE_DAYS, -1)

    def build_field_counts(field: str) -> Column:
        baseline_sum = F.sum(field).over(baseline_window).alias("earlier_blanks")
        return struct(
            lit(field).alias("field"), col(field).alias("blanks"), baseline_sum
        )

    field_counts = daily_counts.withColumns(
        {
            "earlier_rows": F.sum("row_count").over(baseline_window),
            "fields": array(*map(build_field_counts, fields)),
        }
    ).select("*", inline("fields"))

    blanks = col("blanks")
    baseline_blanks = col("earlier_blanks")
    rows = col("row_count")
    baseline_rows = col("earlier_rows")
    unpooled_loglik = _log_likelihood(blanks, rows) + _log_likelihood(
        baseline_blanks, baseline_rows
    )
    pooled_loglik = _log_likelihood(blanks + baseline_blanks, rows + baseline_rows)
    metrics = {
        "blank_share": blanks / rows,
        "usual_share": baseline_blanks / baseline_rows,
        "score": sqrt(2 * (unpooled_loglik - pooled_loglik)),
    }
    rate_increase = col("blank_share") - col("usual_share")
    spikes = field_counts.withColumns(metrics).filter(
        (rate_increase > MIN_RATE_INCREASE) & (col("score") > MIN_SCORE)
    )
    return spikes.select("property_id", "date", "row_count", "field", *metrics)


def _log_likelihood(blank_count: Column, row_count: Column) -> Column:
    """Return the Bernoulli log-likelihood of the rows at the observed blank rate."""
    return sum(
        coalesce_zero(count * log(count / row_count))
        for count in (blank_count, row_count - blank_count)
    )
