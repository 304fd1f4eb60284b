from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import explode, lit

from crosstally import Feeds, Warehouse
from crosstally.plans.quality import audits, blanks, double_loads, jobs, validation
from crosstally.sources.schemas import SchemaError
from tests.support.compare import assert_same_rows
from tests.support.plans import NO_BROADCAST_CONFIG, get_explain_output
from tests.support.rows import (
    DAY,
    RUN_DATE,
    analytics_row,
    conversion_hit,
    crm_row,
    day,
)


def test_union_of_clean_and_quarantined_crm_rows_equals_input(
    spark, warehouse, messy_dir
):
    extra_cols = dict.fromkeys(
        ["copies", "row", "key", "fault", "utm.medium", "a`b"], lit("extra")
    )
    crm = Feeds(spark, messy_dir).crm.withColumns(extra_cols)
    clean, quarantine = jobs.split_crm(warehouse, crm)
    assert_same_rows(clean.union(quarantine.drop("verdict")), crm)
    with validation.check_crm(clean) as revalidated:
        assert revalidated.quarantine.isEmpty()
    assert (
        quarantine.filter("verdict = 'repeat'")
        .drop("verdict")
        .subtract(clean)
        .isEmpty()
    )


def test_quarantined_hits_can_be_revalidated_after_correction(spark, warehouse, rows):
    hits = rows.hits(
        conversion_hit(view_id="v2"), conversion_hit(view_id="v2", date="junk")
    )
    tagged_hits = hits.withColumn("utm.medium", lit("cpc"))
    initial = jobs.split_hits(warehouse, tagged_hits, rows.views("v1"))
    revalidated = jobs.split_hits(
        Warehouse.temporary(spark), initial.quarantine, rows.views("v2")
    )
    assert_same_rows(revalidated.clean.select("date", "`utm.medium`"), [(DAY, "cpc")])
    assert_same_rows(
        revalidated.quarantine.select("date", "verdict"), [("junk", "bad_date")]
    )


def test_hits_are_deduplicated_by_id_even_if_other_columns_differ(warehouse, rows):
    hits = rows.hits(conversion_hit()).withColumn("delivery", explode(lit([1, 1, 2])))
    clean, quarantine = jobs.split_hits(warehouse, hits, rows.views("v1"))
    assert_same_rows(clean.select("delivery"), [(1,)])
    assert_same_rows(
        quarantine.select("delivery", "verdict"), [(1, "repeat"), (2, "repeat")]
    )


@pytest.mark.parametrize("settings, wide_shuffles", [({}, 0), (NO_BROADCAST_CONFIG, 1)])
def test_wide_rows_are_shuffled_at_most_once(
    spark, sample_dir, configure, settings, wide_shuffles
):
    configure(settings)
    feeds = Feeds(spark, sample_dir)
    with patch.object(
        validation, "materialize", wraps=validation.materialize
    ) as materialize_spy:
        with validation.check_hits(feeds.hits, feeds.views) as (clean, quarantine):
            keys_plan, flagged_plan = (
                get_explain_output(call.args[0], "formatted")
                for call in materialize_spy.call_args_list
            )
            assert (
                "page_path" not in keys_plan
                and "web_hits" not in get_explain_output(quarantine)
            )
            # The feed's other two consumers reuse the same cached join.
            assert (
                "InMemoryTableScan" in flagged_plan
                and "InMemoryTableScan" in get_explain_output(clean)
            )
            final_plan = get_explain_output(clean).split("== Initial Plan ==")[0]
            assert (
                final_plan.count("Exchange hashpartitioning(coalesce(key")
                == wide_shuffles
            )


def test_clean_hits_are_cast_and_quarantined_hits_stay_raw(warehouse, rows):
    valid = conversion_hit(total_events="007")
    invalid = conversion_hit(date="20240230")
    hits = rows.hits(
        valid, valid, valid, invalid, invalid, conversion_hit(date="2024-03-13")
    )

    clean, quarantine = jobs.split_hits(warehouse, hits, rows.views("v1"))

    assert_same_rows(clean.select("date", "total_events"), [(DAY, 7), (day(-1), 1)])
    partitions = {file.split("/")[-2] for file in clean.inputFiles()}
    assert partitions == {"date=2024-03-13", "date=2024-03-14"}
    expected = [("20240230", "1", "bad_date"), ("20240230", "1", "repeat")]
    expected += [("20240314", "007", "repeat")] * 2
    assert_same_rows(quarantine.select("date", "total_events", "verdict"), expected)


def test_validation_fails_on_missing_column_or_type_mismatch(warehouse, rows):
    with pytest.raises(SchemaError, match="url should be string but is missing"):
        jobs.split_crm(warehouse, rows.crm().drop("url"))
    with pytest.raises(SchemaError, match="date should be string but is date"):
        jobs.split_hits(
            warehouse, rows.hits().withColumn("date", lit(DAY)), rows.views()
        )


def test_repair_removes_duplicate_loads_and_keeps_legitimate_duplicates(
    warehouse, rows
):
    batch = [analytics_row("d1")] * 2 + [analytics_row(None)] * 3
    other_rows = [analytics_row(deal, date=day(1)) for deal in ("d1", "d1", "d2")]
    other_rows += [analytics_row(date=None)] * 2

    load_counts = jobs.repair_double_loads(
        warehouse, rows.analytics(*batch * 3, *other_rows)
    )

    assert_same_rows(load_counts.select("date", "loads"), [(DAY, 3), (day(1), 1)])
    repaired = warehouse.table(jobs.REPAIRED_ANALYTICS).read()
    assert_same_rows(repaired, rows.analytics(*batch, *other_rows))
    assert_same_rows(
        double_loads.count_loads_per_day(repaired).select("loads"), [(1,), (1,)]
    )


def test_sample_ignores_duplicates_and_weights_sum_to_population_size(rows):
    deals = [crm_row(f"d{number}") for number in range(30)]
    sample = audits.sample_deals(rows.crm(*deals), RUN_DATE).collect()
    assert (len(sample), sum(deal.weight for deal in sample)) == (20, 30)
    assert_same_rows(
        audits.sample_deals(rows.crm(*deals[::-1], *deals[:5] * 9), RUN_DATE), sample
    )


def test_detects_blank_rate_spike_and_ignores_always_blank_columns(rows):
    def make_crm_rows(property_id, offset, populated_count, blank_count):
        make_row = partial(crm_row, property_id=property_id, date=day(offset))
        return [make_row()] * populated_count + [
            make_row(click_id=None),
            make_row(click_id="0"),
        ] * (blank_count // 2)

    crm = rows.crm(
        *make_crm_rows("broken", -14, 40, 0),
        *make_crm_rows("broken", 0, 10, 30),
        *make_crm_rows("too small to tell", -1, 100, 0),
        *make_crm_rows("too small to tell", 0, 2, 2),
        *make_crm_rows("no recent baseline", -15, 40, 0),
        *make_crm_rows("no recent baseline", 0, 10, 30),
    )
    spikes = blanks.detect_blank_rate_spikes(crm).drop("score")
    assert_same_rows(spikes, [("broken", DAY, 40, "click_id", 0.75, 0.0)])
