from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from crosstally import Feeds
from crosstally.catalog import get_query_sql
from crosstally.plans.models import deals, queries
from crosstally.plans.models.volume import forecast_volume
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.rows import DAY, crm_row, day, read_feed

LAST_KNOWN_DAY = date(2024, 3, 24)
LAST_SCORED_DAY = date(2024, 3, 10)


def count_rows_per_site_day(data_dir):
    _, site_days = run_duckdb_query(
        f"SELECT hostname, date FROM ({get_query_sql('crm_with_hostname')})", data_dir
    )
    return Counter(site_day for site_day in site_days if None not in site_day)


def get_deals_opened_in_window(crm, start_date):
    open_dates = {}
    for row in crm:
        if row["current_stage"] == "new" and None not in (row["deal_id"], row["date"]):
            open_dates[row["deal_id"]] = min(
                row["date"], open_dates.get(row["deal_id"], date.max)
            )
    return [
        deal
        for deal, opened_on in open_dates.items()
        if start_date <= opened_on <= LAST_SCORED_DAY
    ]


def area_under_curve(predictions):
    _, labels, scores = map(np.array, zip(*predictions.collect()))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_forecast_covers_seven_days_per_known_site(spark, data_dir):
    actual = count_rows_per_site_day(data_dir)
    sites = {site for site, dt in actual if dt <= LAST_KNOWN_DAY}
    forecast_dates = [LAST_KNOWN_DAY + timedelta(days=offset) for offset in range(1, 8)]
    forecasts = queries.forecast_site_volume(spark, data_dir).collect()
    expected = [(site, dt, actual[site, dt]) for site in sites for dt in forecast_dates]
    assert_same_rows([row[:3] for row in forecasts], expected)
    assert all(0 <= row.expected_rows < np.inf for row in forecasts)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, size):
    actual = count_rows_per_site_day(data_root / size)
    model_sse = naive_sse = 0
    for site, dt, observed, predicted in queries.forecast_site_volume(
        spark, data_root / size
    ).collect():
        model_sse += (observed - predicted) ** 2
        naive_sse += (observed - actual[site, dt - timedelta(days=7)]) ** 2
    assert model_sse < 0.8 * naive_sse


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_rows(rows):
    seasonality = [5, 4, 4, 4, 3, 1, 0]
    crm = [crm_row(url="old.example", date=day(3))] * 50 + [
        crm_row(url="unseen", date=day(1))
    ]
    for site, level, history_days in [("old.example", 10, 70), ("new.example", 2, 4)]:
        for past_date in map(day, range(0, -history_days, -1)):
            crm += (
                [crm_row(url=site, date=past_date)]
                * level
                * seasonality[past_date.weekday()]
            )
    expected = [
        (site, forecast_date, float(level * seasonality[forecast_date.weekday()]))
        for site, level in [("old.example", 10), ("new.example", 2)]
        for forecast_date in map(day, range(1, 8))
    ]
    assert_same_rows(forecast_volume(rows.crm(*crm), DAY).drop("actual_rows"), expected)


def test_each_new_deal_has_label_and_win_probability(spark, data_dir):
    crm = read_feed(data_dir, "crm_export")
    won = {row["deal_id"] for row in crm if row["current_stage"] == "won"}
    predictions = queries.predict_deal_win(spark, data_dir).collect()
    expected = [
        (deal, deal in won)
        for deal in get_deals_opened_in_window(crm, date(2024, 2, 15))
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 < row.win_probability < 1 for row in predictions)


def test_each_new_paid_deal_has_label_and_risk_score(spark, data_dir):
    paid = [
        row
        for row in read_feed(data_dir, "crm_export")
        if row["utm_source"] == "adwords"
    ]
    tracked = {row["event_action"] for row in read_feed(data_dir, "analytics_history")}
    predictions = queries.predict_untracked_deals(spark, data_dir).collect()
    expected = [
        (deal, deal not in tracked)
        for deal in get_deals_opened_in_window(paid, date(2024, 2, 26))
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 < row.risk < 1 for row in predictions)


def test_models_exceed_holdout_auc_thresholds(spark, data_root):
    assert area_under_curve(queries.predict_deal_win(spark, data_root / "sf0.1")) > 0.65
    assert (
        area_under_curve(queries.predict_untracked_deals(spark, data_root / "sf0.1"))
        > 0.72
    )


def test_scores_ignore_future_rows_duplicates_and_row_order(spark, sample_dir):
    def score_deals(crm):
        return deals.win_probability(crm, date(2024, 2, 15), LAST_SCORED_DAY).drop(
            "won"
        )

    crm = Feeds(spark, sample_dir).crm
    baseline = dict(score_deals(crm).collect())
    is_future = col("deal_id").isin(*baseline) & (col("current_stage") != "new")
    perturbed_crm = crm.union(crm).filter(~is_future).repartition(5)
    assert dict(score_deals(perturbed_crm).collect()) == pytest.approx(
        baseline, abs=1e-9
    )


def test_single_class_training_data_returns_smoothed_prior(rows):
    crm = rows.crm(crm_row("old", date=day(-1)), crm_row("new", url=None, source=None))
    assert_same_rows(deals.win_probability(crm, DAY, DAY), [("new", False, 1 / 3)])


def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(deals, "ITERATION_LIMIT", 3)
    with pytest.raises(ArithmeticError):
        queries.predict_deal_win(spark, sample_dir)
