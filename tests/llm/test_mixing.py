from collections import Counter, defaultdict

import pytest

from crosstally.llm.mixing import plan_mix
from crosstally.llm.queries import mixed_words
from crosstally.llm.schedule import schedule_slots
from tests.llm.texts import EDGE_CASE_TEXTS, prose, read_stored_rows, words
from tests.support.compare import assert_same_rows

COLUMNS = "doc_id text source"
ROWS = [
    *((n, prose(n, 20 + n % 50), "big") for n in range(100, 200)),
    *((n, prose(n, 30), "Zed") for n in range(200, 220)),
    *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(300, prose(300, 40), "copies")] * 4,
    (None, prose(1, 3000), "élan"),
    (301, None, "empty"),
]


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(actual_rows: list, input_rows: list[tuple]) -> None:
    expected_sizes = [
        (doc_id, len(words(text)), source) for doc_id, text, source in input_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in actual_rows], expected_sizes
    )
    for source, target in reference_targets(input_rows).items():
        source_rows = [row for row in actual_rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)


@pytest.fixture(scope="module")
def mix(table):
    return plan_mix(table(ROWS, COLUMNS), block_words=16)


def test_every_schedule_prefix_approximates_source_proportions(spark):
    quotas = {"a": 3000, "b": 1500, "c": 499, "none": 0, None: 1}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source string, n_blocks bigint"
    )
    counts = Counter()
    for i, (slot, source, block) in enumerate(
        sorted(schedule_slots(quotas_df).collect())
    ):
        assert (slot, block) == (i, counts[source])
        counts[source] += 1
        assert all(
            abs(counts[name] - (i + 1) * quota / 5000) < 4
            for name, quota in quotas.items()
        )
    assert counts == Counter(quotas)


def test_schedule_meets_quotas_for_one_large_and_many_small_sources(spark):
    quotas = {"large": 2000} | {f"site {n}": 1 + n % 2 for n in range(3000)}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source string, n_blocks bigint"
    )
    slots = schedule_slots(quotas_df).collect()
    assert sorted(row.slot for row in slots) == list(range(6500))
    assert Counter(row.source for row in slots) == quotas


def test_meets_capped_targets_on_edge_cases_and_duplicates(mix):
    assert_meets_targets(mix.words_taken().collect(), ROWS)


def test_slots_are_full_contiguous_single_source_blocks(mix):
    slot_sizes = Counter()
    sources_by_slot = defaultdict(set)
    for segment in mix.pieces.orderBy("slot", "offset").collect():
        assert (
            segment.offset == slot_sizes[segment.slot]
            and segment.start + segment.length <= segment.size
        )
        slot_sizes[segment.slot] += segment.length
        sources_by_slot[segment.slot].add(segment.source)
    assert (
        list(slot_sizes) == list(range(len(slot_sizes)))
        and max(slot_sizes.values()) == 16
    )
    assert {len(sources) for sources in sources_by_slot.values()} == {1}
    partial_counts = Counter(
        tuple(sources_by_slot[slot]) for slot, size in slot_sizes.items() if size < 16
    )
    assert set(partial_counts.values()) == {1}


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(mix, table, configure):
    expected = mix.pieces.collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    documents_df = table(ROWS[::-1], COLUMNS).repartition(5)
    assert_same_rows(plan_mix(documents_df, block_words=16).pieces, expected)
    assert set(plan_mix(documents_df, block_words=16, seed=1).pieces.collect()) != set(
        expected
    )


def test_whole_documents_emits_one_row_per_use_and_interleaves_sources(table):
    sources = ["large"] * 90 + [None] * 10 + ["unweighted"] * 20
    rows = [(n, prose(n, 10), source) for n, source in enumerate(sources)]
    documents_df = table([*rows, rows[95]], COLUMNS)
    mix = plan_mix(
        documents_df, {"large": 1, None: 1}, budget_share=44 / 121, block_words=10
    )
    mixed_df = mix.whole_documents(documents_df)
    assert mixed_df.columns == documents_df.columns
    ids = [row.doc_id for row in mixed_df.collect()]
    assert Counter(n for n in ids if n >= 90) == dict.fromkeys(range(90, 100), 2) | {
        95: 4
    }
    assert len(ids) == 44 and 9 <= sum(n < 90 for n in ids[:22]) <= 13


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_samples_no_words(table, rows):
    sampled_df = (
        plan_mix(table(rows, COLUMNS)).words_taken().select("doc_id", "target", "taken")
    )
    assert_same_rows(sampled_df, [(row[0], 0.0, 0) for row in rows])


def test_sample_meets_targets(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", *COLUMNS.split())
    assert_meets_targets(mixed_words(spark, sample_dir).collect(), documents)
