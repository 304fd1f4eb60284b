"""Predict deal outcomes from the features available when a deal is opened.

The model is a logistic regression over hashed features. Feature hashing needs no site vocabulary,
so the model's size is bounded, and an unseen value simply carries no weight.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, trim

from crosstally.functions.columns import null_as_false, all_not_null
from crosstally.functions.ids import is_captured
from crosstally.functions.numbers import sum_or_zero, sum_if
from crosstally.functions.urls import canonical_host, site_section, url_host
from crosstally.plans.crm.rows import NEW, WON, is_paid
from crosstally.sources.scratch import materialize

# The L2 penalty equals a normal prior with this precision, keeping weights of rare values near 0.
PRIOR_PRECISION = 2.0
# Relative convergence tolerance for the loss. Not converging by the iteration limit is an error.
TOLERANCE = 1e-6
ITERATION_LIMIT = 10_000
# Feature vector size, independent of data volume. Values with colliding hashes share a weight.
NUM_HASH_FEATURES = 2**16


def predict_untracked_risk(
    crm: DataFrame, analytics: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Predict the `risk` that each paid deal opened in the period never appears in web analytics."""
    tracked = analytics.select(col("event_action").alias("deal_id"))
    deals = _with_membership_flag(
        get_opened_deals(crm.filter(is_paid())), tracked, "tracked"
    )
    labelled = deals.withColumn("untracked", ~col("tracked"))
    return score_period(labelled, "untracked", first_day, last_day, "risk")


def win_probability(crm: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Predict the `win_probability` of each deal opened in the period."""
    labelled = _with_membership_flag(
        get_opened_deals(crm), crm.filter(col("current_stage") == WON), "won"
    )
    return score_period(labelled, "won", first_day, last_day, "win_probability")


def get_opened_deals(crm: DataFrame) -> DataFrame:
    """Return one row per deal with the `opened_on` date and features of its earliest `NEW` row."""
    feature_cols = [
        coalesce(value.cast("string"), lit("(null)")).alias(name)
        for name, value in _feature_columns().items()
    ]
    return (
        crm.filter((col("current_stage") == NEW) & all_not_null("deal_id", "date"))
        .select(
            "deal_id",
            struct(col("date").alias("opened_on"), *feature_cols).alias("opening"),
        )
        .groupBy("deal_id")
        .agg(F.min("opening").alias("opening"))
        .select("deal_id", "opening.*")
    )


def score_period(
    deals: DataFrame, outcome: str, first_day: date, last_day: date, name: str
) -> DataFrame:
    """Train on the `outcome` of deals opened before the period, and score those opened in it."""
    deals = materialize(deals.filter(col("opened_on") <= last_day))
    # Aggregate deals with the same features and label into one weighted training example.
    training_data = materialize(
        deals.filter(col("opened_on") < first_day)
        .groupBy(*_feature_columns(), col(outcome).cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    scored = _predict(training_data, deals.filter(col("opened_on") >= first_day))
    return scored.select("deal_id", outcome, col("chance").alias(name))


def _feature_columns() -> dict[str, Column]:
    return {
        "site": canonical_host(url_host("url")),
        "section": site_section("url"),
        "source": col("source"),
        "tag": lower(trim("utm_source")),
        "sent": col("conversion_sent"),
        "has_browser_id": is_captured("google_client_id"),
        "has_click_id": is_captured("click_id"),
    }


def _with_membership_flag(deals: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Add a boolean column `name` that is true for deals present in `lookup`."""
    flags = lookup.select("deal_id").distinct().withColumn(name, lit(True))
    return deals.join(flags, "deal_id", "left").withColumn(name, null_as_false(name))


def _predict(training_data: DataFrame, deals: DataFrame) -> DataFrame:
    num_samples, num_positives = training_data.agg(
        sum_or_zero("weight"), sum_if(col("label") == 1, "weight")
    ).first()
    if num_positives in (0, num_samples):
        # The training data has at most one class, so fall back to Laplace's rule of succession.
        return deals.withColumn("chance", lit((num_positives + 1) / (num_samples + 2)))

    feature_names = list(_feature_columns())
    hasher = FeatureHasher(
        inputCols=feature_names, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / num_samples,
        standardization=False,
        tol=TOLERANCE,
        maxIter=ITERATION_LIMIT,
    )
    model = regression.fit(hasher.transform(training_data))
    if model.summary.totalIterations >= ITERATION_LIMIT:
        raise ArithmeticError(
            f"The fit has not converged after {ITERATION_LIMIT} iterations"
        )
    scored = model.transform(hasher.transform(deals))
    return scored.withColumn("chance", vector_to_array("probability")[1])
