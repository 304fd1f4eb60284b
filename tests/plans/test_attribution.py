from collections import Counter, defaultdict
from itertools import groupby, pairwise

from crosstally.plans.attribution import channels, click_ids, queries
from tests.support.compare import assert_same_rows
from tests.support.graphs import reference_reach_probabilities
from tests.support.rows import at, crm_row, page_hit, read_feed

# Sentinel states are integers so they cannot collide with channel names.
START, SUCCESS, FAILURE = 0, 1, 2


def test_recovers_click_id_from_url_with_fallback_to_latest_prior_landing(rows):
    def make_deal_without_click_id(deal_id, client_id="b1", **overrides):
        return crm_row(deal_id, click_id=None, google_client_id=client_id, **overrides)

    crm = rows.crm(
        make_deal_without_click_id("in url", url="a.example/?gclid=own"),
        make_deal_without_click_id("in hits"),
        make_deal_without_click_id("too early", changed_at=at(days=-9)),
        make_deal_without_click_id("blank browser", "0"),
    )
    hits = rows.hits(
        page_hit(page_path="/?gclid=tied", hit_time=at(days=-2), hit_id=1),
        page_hit(page_path="/?gclid=last", hit_time=at(days=-2), hit_id=2),
        page_hit(page_path="/?gclid=", hit_time=at(days=-1), hit_id=3),
        page_hit(page_path="/?gclid=after", hit_time=at(microseconds=1), hit_id=4),
        page_hit("0", page_path="/?gclid=anyone", hit_id=5),
    )
    expected = [("in url", "own", "url"), ("in hits", "last", "hits")]
    expected += [("too early", None, "none"), ("blank browser", None, "none")]
    assert_same_rows(click_ids.recover_click_ids(crm, hits).drop("date"), expected)


def test_removing_channel_on_every_converting_path_gives_zero_probability(rows):
    paths = {"lead": ["ads", "ads", "mail"], "browser": ["ads"], "reader": ["blog"]}
    hits = [
        page_hit(visitor, source_medium=channel, hit_time=at(hours=hour))
        for visitor, path in paths.items()
        for hour, channel in enumerate(path)
    ]
    effects = channels.compute_removal_effects(
        rows.hits(*hits), rows.crm(crm_row(google_client_id="lead"))
    )
    expected = [("ads", 2, 1 / 3, 0), ("mail", 1, 1 / 3, 0), ("blog", 1, 1 / 3, 1 / 3)]
    assert_same_rows(effects.drop("view_id"), expected)


def test_removal_effects_match_reference_on_feed_data(spark, data_dir):
    lead_client_ids = {
        row["google_client_id"] for row in read_feed(data_dir, "crm_export")
    }
    touchpoints_by_visitor = defaultdict(list)
    for hit in sorted(
        read_feed(data_dir, "web_hits"), key=lambda h: (h["hit_time"], h["hit_id"])
    ):
        view_id, client_id, channel = (
            hit["view_id"],
            hit["client_id"],
            hit["source_medium"],
        )
        has_valid_keys = None not in (view_id, channel) and client_id not in (
            None,
            "",
            "0",
        )
        if has_valid_keys and hit["event_category"] == "page":
            touchpoints_by_visitor[view_id, client_id].append(channel)

    chains = defaultdict(Counter)
    visitor_counts = Counter()
    for (view_id, client_id), touchpoints in touchpoints_by_visitor.items():
        path = [channel for channel, _ in groupby(touchpoints)]
        chains[view_id].update(
            pairwise(
                [START, *path, SUCCESS if client_id in lead_client_ids else FAILURE]
            )
        )
        visitor_counts.update((view_id, channel) for channel in set(path))

    def get_conversion_probability(view_id, removed_channel=None):
        return reference_reach_probabilities(chains[view_id], SUCCESS, removed_channel)[
            START
        ]

    expected = [
        (
            *key,
            count,
            get_conversion_probability(key[0]),
            get_conversion_probability(*key),
        )
        for key, count in visitor_counts.items()
    ]
    assert_same_rows(queries.channel_removal_effect(spark, data_dir), expected)
