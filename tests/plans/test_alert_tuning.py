import numpy as np

from crosstally.plans.alerts import backtests, triage
from crosstally.plans.alerts.gaps import filter_flagged_site_days
from tests.support.compare import assert_same_rows
from tests.support.rows import DAY, at, crm_row, day


def statistics_row(hostname, crm, ads, date=DAY, ga=None):
    gap = f"{100 - ads / crm * 100:.1f}%" if crm and ads is not None else None
    return (hostname, date, crm, ga, ads, None, gap, None)


def test_significant_gaps_exclude_sampling_noise_from_small_sites(rows):
    rng = np.random.default_rng(0)
    deal_counts = rng.integers(1, 40, size=2000).tolist()
    healthy_sites = [
        statistics_row(str(n), count, float(rng.poisson(count)))
        for n, count in enumerate(deal_counts)
    ]
    faulty_sites = [
        statistics_row("slight", 20_000, 19_000.0),
        statistics_row("dead", 30, 0.0),
    ]
    statistics = rows.statistics(
        *healthy_sites, *faulty_sites, statistics_row("no deals", 0, 5.0)
    )

    assert filter_flagged_site_days(statistics).count() > 1000
    assert_same_rows(
        triage.find_significant_gaps(statistics).select("hostname"),
        [("slight",), ("dead",)],
    )


def test_borderline_gap_is_significant_when_shared_by_enough_sites(rows):
    def make_site_rows(date, n_faulty):
        return [
            statistics_row(f"{n}.example", 5, 0.0 if n < n_faulty else 5.0, date)
            for n in range(10)
        ]

    significant_gaps = triage.find_significant_gaps(
        rows.statistics(
            *make_site_rows(DAY, n_faulty=2), *make_site_rows(day(1), n_faulty=3)
        )
    )
    assert_same_rows(significant_gaps.select("date"), [(day(1),)] * 3)


def test_outlier_system_disagrees_with_both_other_systems(rows):
    totals = {
        "not_a_crm_site": (None, 36, None),
        "crm": (None, 10, 9.0),
        "analytics": (10, 20, 10.0),
        "ads": (10, 10, None),
        "unclear": (10, 20, 30.0),
        "all agree": (10, 9, 9.5),
        "each agrees with another": (100, 92, 85.0),
    }
    site_days = [
        statistics_row(name, crm, ads, ga=ga) for name, (crm, ga, ads) in totals.items()
    ]
    site_days.append(statistics_row("crm", 5, 5.0, day(-1), ga=5))
    outliers = triage.find_outlier_systems(rows.statistics(*site_days))
    strengths = [6.0, 10**0.5, 10 / 30**0.5, 10**0.5, 20 / 40**0.5]
    expected = [(name, name, strength) for name, strength in zip(totals, strengths)]
    assert_same_rows(outliers.select("hostname", "suspect", "strength"), expected)


def test_higher_tolerance_can_split_incident(rows):
    conversions_by_offset = {0: 5.0, 1: 8.0, 2: 15.0, 4: 2.0}
    site_days = [
        statistics_row("a.example", 10, ads, day(offset))
        for offset, ads in conversions_by_offset.items()
    ]
    actual = backtests.compare_tolerances(rows.statistics(*site_days), [10, 20, 80])
    expected = [
        (10.0, 4, 2, 20.0, 1.0),
        (20.0, 3, 3, 18.0, 0.9),
        (80.0, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_late_arriving_rows_cause_false_alarm_and_mask_next_drop(rows):
    def make_export_rows(offset, n_on_time, n_late=0):
        before_cutoff = at(days=offset, hours=18, microseconds=-1)
        export_times = [before_cutoff] * n_on_time + [
            at(days=offset + 1, hours=18)
        ] * n_late
        return [
            crm_row(date=day(offset), exported_at=timestamp)
            for timestamp in export_times
        ]

    crm = rows.crm(
        *make_export_rows(0, 10),
        *make_export_rows(1, 5, n_late=5),
        *make_export_rows(2, 5),
        *make_export_rows(4, 1),
    )
    assert_same_rows(
        backtests.backtest_volume_checks(crm),
        [
            (day(1), 50.0, 100.0, "false_alarm"),
            (day(2), 100.0, 50.0, "missed"),
            (day(3), 0.0, 0.0, "confirmed"),
            (day(4), None, None, "quiet"),
        ],
    )
