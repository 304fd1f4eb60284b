"""Generate test feeds with frequent null and malformed values in every column that allows them.

Values are sampled from small pools so that ties, duplicates and coincidental matches are common.
All malformed URLs, dates and JSON are synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from crosstally.plans.ingest.responses import REPORT_FIELDS
from crosstally.plans.reports.saved import DIMENSIONS, METRICS
from crosstally.sources.schemas import AD_STATS
from tests.support.rows import write_feeds

DAYS = [date(2024, 3, day) for day in (9, 10, 11, 13, 13, 13, 14, 15, 18, 25, 31)]
DAYS += [date(2024, 2, 10), date(2024, 2, 29), date(2023, 12, 31)]
HOSTS = ["a.example"] * 3 + [
    "b.example",
    "m.a.example",
    "WWW.A.example.",
    "Пример.test",
    "www.",
]
URLS = [f"https://{host}/offers/?x=1" for host in HOSTS] + [
    "\t a.example:8443/a b",
    "//user:pass@x@b.example#top",
    "https://a.example/?gclid=from-url&b=1",
    "https://a.example/?gclid=&gclid=second",
    "https://<b>&.example/",
    "http://[::1]:80/",
    "/only/path",
    "",
]
DEAL_IDS = [str(number) for number in range(100, 125)] + [
    "",
    "(not set)",
    "\U0001f600",
    "￮",
]
CLIENT_IDS = ["b1", "b1", "b2", "b3", "b4", "k1", "", "0"]
CHANNELS = ["google / cpc"] * 5 + [
    "Google / Cpc",
    "(direct) / (none)",
    "start",
    "goal",
    "",
]
STAGES = ["new", "new", "new", "contacted", "qualified", "won", "lost", "on_hold"]
VIEW_IDS = ["100000000"] * 3 + ["v1", "v2", "unlisted"]
DATE_STRINGS = ["20240314"] * 3 + [
    "2024-03-14",
    "20240311",
    "2024-03-13",
    "20240320",
    "20240401",
]
DATE_STRINGS += [
    "20240230",
    "2024-0314",
    "2024-3-14",
    " 20240314",
    "20240314\n",
    "00000101",
    "",
]
COUNT_STRINGS = ["1"] * 6 + [
    "0",
    "007",
    "999999999",
    "1000000000",
    "1.0",
    "-1",
    "",
    "1\n",
    "١",
]
AD_IDS = {
    "customer": ["1", "1", "12", "(not set)"],
    "campaign": ["23", "23", "3", "(not set)"],
    "ad_group": ["4", "4", "5", ""],
    "creative": ["6", "7"],
}
# Timestamps at, just before and just after the time boundaries used by the jobs.
TIMES = [
    start + timedelta(hours=hours, microseconds=offset_micros)
    for start in (datetime(2024, 3, 11), datetime(2024, 3, 15), datetime(2024, 3, 31))
    for hours in (0, 0.001, 1, 2.5, 6, 12, 24, 26.5, 54)
    for offset_micros in (-1, 0, 0, 1)
]

CRM_VALUE_POOLS = {
    "deal_id": DEAL_IDS + [str(number) for number in range(200, 220)],
    "date": DAYS,
    "lead_date": DAYS,
    "source": ["web_form", "phone"],
    "utm_source": ["adwords"] * 8 + ["AdWords", " adwords ", "adwords\t", "organic"],
    "google_client_id": CLIENT_IDS,
    "click_id": [None, None, "", "0", "k1", "k2", " k3 ", 'k,"4"'],
    "url": URLS,
    "previous_stage": STAGES,
    "current_stage": STAGES,
    "conversion_sent": ["yes", "yes", "no", "YES"],
    "property_id": ["p1", "p1"] + [f"p{number}" for number in range(2, 40)],
    "changed_at": TIMES,
    "exported_at": TIMES + [datetime(2024, 2, 29, 23, 59, 59), datetime(2024, 3, 1)],
}
ANALYTICS_VALUE_POOLS = {
    "date": DAYS[1:9],
    "hostname": HOSTS + ["(not set)", "<b>&.example", ""],
    "event_action": DEAL_IDS + ["D-101", " 102", "999"],
    "event_label": ["purchase", "B2B <fleet>"],
    **{f"adwords_{level}_id": ids for level, ids in AD_IDS.items()},
    "total_events": [1, 1, 1, 2, 0, -1],
}
HIT_VALUE_POOLS = ANALYTICS_VALUE_POOLS | {
    "view_id": VIEW_IDS,
    "date": DATE_STRINGS,
    "event_category": ["Bitrix_conversions"] * 3
    + ["page"] * 3
    + ["engagement", "PAGE"],
    "source_medium": CHANNELS,
    "total_events": COUNT_STRINGS,
    "event_value": COUNT_STRINGS,
    "client_id": CLIENT_IDS + [f"stranger{number}" for number in range(8)],
    "page_path": [
        "/",
        "/a#x?y",
        "/a?gclid=g1",
        "/a?x&gclid=g2#z",
        "/?gclid=",
        "/?agclid=g3",
        "",
    ],
    "device_category": ["mobile", "desktop"],
    "hit_time": TIMES,
    "received_at": TIMES,
}
AD_VALUE_POOLS = dict(
    zip(AD_STATS, [DAYS, *AD_IDS.values(), [10], [1, 2], [0, 2_500_000]])
) | {"conversions": [0.0, 0.25, 1.0, 1.0, 2.5, -0.75, math.nan, math.inf, -math.inf]}


def write_messy_feeds(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)

    def generate_rows(
        num_rows: int, pools: dict, non_null_cols: tuple = (), id_col: str | None = None
    ) -> list[dict]:
        def sample_value(column: str) -> object:
            return (
                rng.choice(pools[column])
                if column in non_null_cols or rng.random() > 0.07
                else None
            )

        return [
            {col: sample_value(col) for col in pools} | ({id_col: i} if id_col else {})
            for i in range(num_rows)
        ]

    def add_duplicates(records: list[dict]) -> list[dict]:
        all_records = records + rng.choices(records[:40], k=len(records) // 8)
        return rng.sample(all_records, len(all_records))

    analytics_rows = add_duplicates(generate_rows(300, ANALYTICS_VALUE_POOLS))
    restatement_pools = AD_VALUE_POOLS | {"restated_at": TIMES[:3]}
    report_file_pools = {
        "view_id": VIEW_IDS[2:],
        "report_date": DAYS,
        "fetched_at": TIMES,
        "http_status": [200] * 12 + [503],
        "body": [_random_report_body(rng) for _ in range(200)],
    }
    return write_feeds(
        data_dir,
        crm_export=add_duplicates(
            generate_rows(700, CRM_VALUE_POOLS, ("exported_at",))
        ),
        web_hits=add_duplicates(
            generate_rows(1200, HIT_VALUE_POOLS, ("hit_time", "received_at"), "hit_id")
        ),
        analytics_history=analytics_rows
        + 2 * [row for row in analytics_rows if row["date"] == DAYS[1]],
        ad_stats=add_duplicates(generate_rows(250, AD_VALUE_POOLS)),
        ad_restatements=add_duplicates(
            generate_rows(
                200,
                restatement_pools,
                (*list(AD_STATS)[:5], "restated_at"),
                "restatement_id",
            )
        ),
        report_files=generate_rows(
            70, report_file_pools, ("view_id", "report_date", "fetched_at"), "file_id"
        ),
        report_requests=generate_rows(
            150, _build_request_value_pools(rng), id_col="request_id"
        ),
        view_registry=[{"view_id": view} for view in [*VIEW_IDS[:-1], "idle", None]],
        alert_recipients=[
            {"email": email} for email in ("a@x.example", "A@x.example", None) * 2
        ],
    )


def _random_report_body(rng: random.Random) -> str:
    fields = [name for name in REPORT_FIELDS if rng.random() > 0.05]
    fields += rng.sample(list(REPORT_FIELDS), rng.randrange(2))
    rng.shuffle(fields)
    pools = HIT_VALUE_POOLS | {
        "date": DATE_STRINGS + [20240314] * 5,
        "total_events": COUNT_STRINGS + [3, None],
    }
    rows = [
        [rng.choice(pools[name]) for name in fields] for _ in range(rng.randrange(8))
    ]
    rows = [rng.choice([row, row, row[:-2], [*row, "extra"]]) for row in rows]
    body = json.dumps(
        {"rows": rows, "columns": [REPORT_FIELDS[name] for name in fields]}
    )
    malformed_bodies = [
        body[:-1],
        body + " x",
        f"[{body}]",
        '{"error": {"message": "no"}}',
        "",
        "null",
    ]
    malformed_bodies += [
        '{"columns": [], "rows": [null]}',
        '{"columns": [], "rows": [[], 5]}',
    ]
    return body if rng.random() > 0.15 else rng.choice(malformed_bodies)


def _build_request_value_pools(rng: random.Random) -> dict[str, list]:
    def sample_field_lists(valid_fields: list[str]) -> list[list]:
        return [
            rng.choices(valid_fields * 9 + ["other", None], k=rng.randrange(4))
            for _ in range(60)
        ]

    def sample_filter(field: str | None) -> dict:
        return {
            "field": field,
            "expected": rng.choice([*HIT_VALUE_POOLS.get(field, [])[:6], None]),
        }

    return {
        "view_id": VIEW_IDS,
        "start_date": [date(1900, 1, 1), *DAYS[:8]],
        "end_date": [date(9999, 12, 31), *DAYS[5:11]],
        "dimension_names": sample_field_lists(DIMENSIONS),
        "metric_names": sample_field_lists(METRICS),
        "filters": [
            list(map(sample_filter, fields[:2]))
            for fields in sample_field_lists(DIMENSIONS)
        ]
        + [[None]],
    }
