import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_128_digest

from crosstally.llm.corpus import normalize_whitespace
from crosstally.llm.count_min import (
    CountMinSketch,
    flag_probable_duplicates,
    build_sparse_sketch,
)
from crosstally.llm.queries import repeated_passages
from crosstally.llm.repeats import (
    _OCCURRENCE_DTYPE,
    _is_first_occurrence,
    _DedupStages,
    remove_repeated_passages,
)
from tests.llm.texts import EDGE_CASE_TEXTS, prose, read_stored_rows, words
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan


def reference_remove_repeats(rows: list[tuple], window: int = 20) -> list[tuple]:
    """Return each document's ID, word count, removed positions and remaining words."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        doc_words, removed = words(text), set()
        for start in range(len(doc_words) - window + 1):
            if (passage := " ".join(doc_words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [word for i, word in enumerate(doc_words) if i not in removed]
        results.append((doc_id, len(doc_words), sorted(removed), remaining_words))
    return results


def collect_removal_results(deduped_df) -> list[tuple]:
    results = []
    for row in deduped_df.collect():
        removed = [start + n for start, length in row.removed for n in range(length)]
        assert len(removed) == row.n_removed
        results.append((row.doc_id, row.n_words, removed, words(row.text)))
    return results


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    partitions = (
        np.random.default_rng(1).integers(0, 400_000, (5, 20_000)).astype(np.uint32)
    )
    merged = CountMinSketch(4 * partitions.size)
    for partition in partitions:
        merged.merge(build_sparse_sketch(partition))
    keys, counts = np.unique(partitions, return_counts=True)
    assert (merged.estimate(keys) >= np.minimum(counts, 2)).all()
    assert (merged.estimate(keys[counts == 1]) > 1).mean() < 0.02


def test_partitioned_sketch_has_no_false_negatives_and_few_false_positives():
    unique_keys = np.unique(
        np.random.default_rng(2).integers(2**32, size=100_000, dtype=np.uint32)
    )
    keys = np.concatenate([unique_keys, unique_keys[::10], [unique_keys[1]] * 255])
    is_duplicate = np.isin(keys, keys[len(unique_keys) :])
    flags = flag_probable_duplicates(keys, 4)
    assert flags[is_duplicate].all()
    assert flags[~is_duplicate].mean() < 0.02


def test_computes_digests_only_for_words_in_candidate_windows(monkeypatch):
    hashed_words = []

    def digest_spy(word: bytes) -> bytes:
        hashed_words.append(word)
        return xxh3_128_digest(word)

    monkeypatch.setattr("crosstally.llm.windows.xxh3_128_digest", digest_spy)
    texts = [
        " ".join(f"w{n}" for n in range(*span))
        for span in [(0, 50_000), (16_370, 16_400)]
    ]
    block = pa.table({"doc_id": [1, 2], "text": texts, "number": [0, 0]})
    stages = _DedupStages(window_words=20, n_shards=1, counters_per_key=4)
    occurrences = stages.report(block, stages.estimate(stages.sketch(block)))
    assert stages.remove(block, stages.group(occurrences))["n_removed"].to_pylist() == [
        0,
        30,
    ]
    assert len(hashed_words) < 50_000 / 4


def test_distinguishes_digests_with_one_matching_half():
    rows = [
        (1, 1, 0, 5),
        (1, 2, 1, 5),
        (1, 1, 0, 3),
        (1, 1, 1, 3),
        (2, 2, 0, 9),
        (1, 2, 1, 9),
    ]
    assert np.flatnonzero(
        _is_first_occurrence(np.array(rows, _OCCURRENCE_DTYPE))
    ).tolist() == [1, 2, 4]


def test_sparse_sketch_emits_hot_key_at_most_twice():
    assert build_sparse_sketch(np.array([7] * 1000 + [3, 9, 9])).tolist() == [
        3,
        7,
        7,
        9,
        9,
    ]


@pytest.mark.parametrize(
    "window, counters_per_key", [(1, 4), (5, 4), (7, 0), (12, 0.5)]
)
def test_small_vocab_texts_match_brute_force_for_any_sketch_size(
    table, window, counters_per_key
):
    rng = random.Random(window)
    ids = rng.sample(range(-500, 500), 80)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "A"], [5, 5, 1], k=n % 40))) for n in ids
    ]
    deduped_df = remove_repeated_passages(table(rows), window, 300, counters_per_key)
    assert_same_rows(
        collect_removal_results(deduped_df), reference_remove_repeats(rows, window)
    )


def test_matches_brute_force_on_edge_cases_long_texts_and_duplicates(table):
    passage = prose(1, 60)
    overlapping_texts = [
        f"{prose(n, 30)} {passage} {prose(-n, n)}" for n in range(2, 30)
    ]
    texts = [*EDGE_CASE_TEXTS, *overlapping_texts, "echo " * 100_000, prose(99, 50_000)]
    rows = [*enumerate(texts), *[(-1, prose(77, 25))] * 3, (None, prose(99, 40))]
    assert_same_rows(
        collect_removal_results(remove_repeated_passages(table(rows))),
        reference_remove_repeats(rows),
    )


def test_long_words_differing_only_in_the_middle_are_not_duplicates(table):
    rows = [(n, f"see aaaaaaaaa{n % 50:02}zzzzzzzzz now") for n in range(60)]
    assert_same_rows(
        collect_removal_results(remove_repeated_passages(table(rows), 3)),
        reference_remove_repeats(rows, 3),
    )


def test_normalize_whitespace_collapses_runs_to_single_space(table):
    texts = [*EDGE_CASE_TEXTS, *map("".join, product("é \t\n\v\f\r\x1c\xa0", repeat=4))]
    normalized_df = table(enumerate(texts)).select(
        "doc_id", normalize_whitespace("text")
    )
    assert_same_rows(
        normalized_df, [(n, " ".join(words(text))) for n, text in enumerate(texts)]
    )


def test_preserves_whitespace_in_remaining_text(table):
    deduped_df = remove_repeated_passages(
        table([(1, "a b\tc "), (2, " x\n\na  b c y\n z")]), 3
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, "a b\tc "), (2, " x\n\ny\n z")]
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_passages(table([])).collect() == []


def test_sample_matches_brute_force_and_shuffles_texts_once(spark, sample_dir):
    result_df = repeated_passages(spark, sample_dir).drop("removed")
    assert get_executed_plan(result_df).count("FileScan") == 1
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, removed, remaining_words in reference_remove_repeats(
            documents
        )
    ]
    assert_same_rows(result_df, expected)
