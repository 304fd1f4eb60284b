from collections import Counter

import pytest

import corpus_pipeline
from crosstally.llm.corpus import DOCUMENTS_SCHEMA, read_table
from crosstally.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, junk, prose
from tests.support.compare import assert_same_rows
from tests.support.plans import NO_BROADCAST_CONFIG, get_explain_output

# Synthetic address for testing.
EMAIL_ADDRESS = "jo.doe@example.com"


def write_corpus(table, corpus_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (n, text, None, "a" if (n or 0) % 4 else "b", len(text or ""))
        for n, text in texts
    ]
    table(rows, " ".join(DOCUMENTS_SCHEMA)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(labels, "doc_id quality").write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, table, tmp_path_factory) -> list[list]:
    """Return each stage's output for prose (0-79), junk (80-99), duplicates, PII and edge cases."""
    texts = [(n, (prose if n < 80 else junk)(n, 50 + 9 * (n % 40))) for n in range(100)]
    texts += [(100, texts[7][1]), (101, texts[39][1].replace(" ", "  ", 1)), texts[8]]
    texts += [
        (104, f"{prose(104, 300)} Write to {EMAIL_ADDRESS} today."),
        (None, prose(105, 200)),
    ]
    texts += list(enumerate([*EDGE_CASE_TEXTS, prose(106, 5000)], 200))
    labels = [(n, int(n < 80)) for n in range(100)]
    corpus_dir = write_corpus(table, tmp_path_factory.mktemp("corpus"), texts, labels)
    outputs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))
    assert [output.dtypes for output in outputs[1:-1]] == [
        list(DOCUMENTS_SCHEMA.items())
    ] * 4
    return [output.collect() for output in outputs[1:]]


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows if (row.doc_id or 0) < 200)


def test_quality_filter_drops_junk_and_keeps_prose(results):
    assert ids(results[0]) == Counter([*range(80), 8, 100, 101, 104, None])


def test_deduplication_keeps_first_document_per_group(results):
    assert ids(results[1]) == Counter([*range(80), 104, None])


def test_deidentification_changes_only_document_with_pii(results):
    (changed,) = set(results[2]) - set(results[1])
    assert changed.doc_id == 104 and changed.n_chars == len(changed.text)
    assert EMAIL_ADDRESS not in changed.text and len(results[2]) == len(results[1])


def test_mixing_upsamples_small_source_and_downsamples_large_source(results):
    assert set(results[3]) < set(results[2])
    counts = Counter(results[3])
    assert {counts[row] for row in results[2] if row.source == "a"} == {0, 1}
    assert {counts[row] for row in results[2] if row.source == "b" and row.text} <= {
        2,
        3,
    }


def test_packs_every_document_occurrence_without_truncation(results):
    first_segments = [segment for segment in results[4] if segment.start == 0]
    assert ids(first_segments) == ids(results[3])
    assert sum(segment.length for segment in results[4]) == sum(
        segment.doc_tokens for segment in first_segments
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_of_each, corpus_pipeline.mix_sources]
)
def test_join_shuffles_texts_only_once(spark, sample_dir, configure, stage):
    configure(NO_BROADCAST_CONFIG)
    plan = get_explain_output(
        stage(spark, read_table(spark, sample_dir, "documents"), sample_dir)
    )
    assert plan[plan.index("Join") : plan.index("FileScan")].count("Exchange") == 1


def test_empty_corpus_returns_no_sequences(spark, table, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(table, tmp_path, [], [])).collect()
        == []
    )


def test_pipeline_produces_deterministic_segments_on_sample(spark, sample_dir):
    first, second = (
        corpus_pipeline.run(spark, sample_dir)
        .select("doc_id", "start", "ids_crc32")
        .collect()
        for _ in range(2)
    )
    assert len(first) > 500
    assert_same_rows(first, second)
