import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from crosstally.llm.corpus import read_table
from crosstally.llm.discriminant import fit_discriminant
from crosstally.llm.quality_classifier import QualityClassifier, is_held_out
from crosstally.llm.queries import quality_scores
from tests.llm.texts import EDGE_CASE_TEXTS, junk, prose, read_stored_rows
from tests.support.compare import assert_same_rows

LABELLED_ROWS = [
    (n, (prose if n % 5 else junk)(n, 5 + 7 * n), int(n % 5 > 0)) for n in range(1, 100)
]


def fit(table, rows: list[tuple], extra_labels: list[tuple] = ()) -> QualityClassifier:
    labels_df = table([*(row[::2] for row in rows), *extra_labels], "doc_id quality")
    return QualityClassifier.fit(table(rows), labels_df)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    labels = np.arange(300) % 3 > 0
    points = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) * (2 - labels[:, None])

    def compute_weighted_density(class_points: np.ndarray) -> np.ndarray:
        covariance = 0.8 * np.cov(class_points.T, bias=True) + 0.2 * np.diag(
            points.var(axis=0)
        )
        centred = points - class_points.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            len(class_points)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    positive = compute_weighted_density(points[labels])
    negative = compute_weighted_density(points[~labels])
    rows = list(zip(range(300), points.tolist(), labels.astype(int).tolist()))
    examples_df = spark.createDataFrame(
        rows, "id int, features array<double>, label int"
    )
    scored_df = examples_df.select(
        "id", fit_discriminant(examples_df, 3, 0.2).score("features")
    )
    assert [score for _, score in sorted(scored_df.collect())] == pytest.approx(
        positive / (positive + negative)
    )


def test_keeps_unseen_prose_drops_unseen_junk_and_preserves_columns(table):
    documents_df = table(
        (n, (prose if n % 3 else junk)(n, n - 950)) for n in range(1000, 1100)
    )
    filtered_df = fit(table, LABELLED_ROWS).keep_good(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(1000, 1100) if n % 3
    }


def test_edge_case_scores_are_in_range_and_ignore_invalid_or_duplicate_labels(table):
    long_texts = ["x" * 10**6, prose(1, 50_000)]
    texts_df = table(
        [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (None, "a"), (3, "one")]
    )
    edge_case_labels = [(None, 0), (1, None), (2, 1), (5, 1), (9999, 0)]
    baseline, actual = (
        texts_df.select(
            "doc_id", fit(table, LABELLED_ROWS, extra_labels).score("text")
        ).collect()
        for extra_labels in ([], edge_case_labels)
    )
    assert len(baseline) == texts_df.count() and all(
        0 <= score <= 1 for _, score in baseline
    )
    assert_same_rows(actual, baseline)


@pytest.mark.parametrize(
    "rows, score",
    [([], 1), ([(1, "a", 1)], 1), ([(1, None, 0)], 0), ([(1, "", 0), (2, "", 1)], 0.5)],
)
def test_score_is_defined_with_insufficient_training_data(table, rows, score):
    classifier = fit(table, rows)
    assert table([(1, "a b")]).select(classifier.score("text")).first()[
        0
    ] == pytest.approx(score)
    assert classifier.keep_good(table([])).collect() == []


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    scores = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    is_correct = [row.predicted == true_labels[row.doc_id] for row in held_out_rows]
    assert sum(is_correct) / len(is_correct) > 0.97

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)
