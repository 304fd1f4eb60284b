from itertools import pairwise

import pytest

from crosstally.llm.fingerprints import (
    Chunker,
    compute_chunk_spans,
    containment_score,
    fingerprint,
    build_gear_table,
)
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.compare import assert_same_rows


def reference_chunks(text: str | None, chunker: Chunker = Chunker()) -> list[bytes]:
    data = (text or "").encode()
    gear = build_gear_table().tolist()
    base_threshold = 2**16 // chunker.normal_bytes
    boundaries = [0]
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        size = end - boundaries[-1]
        is_short = size < chunker.normal_bytes
        threshold = (
            base_threshold >> chunker.normalisation
            if is_short
            else base_threshold << chunker.normalisation
        )
        if (
            size >= chunker.min_bytes
            and rolling_hash < threshold
            or size == chunker.max_bytes
        ):
            boundaries.append(end)
    return [
        data[start:end]
        for start, end in pairwise([*boundaries, len(data)])
        if start < end
    ]


def compute_containment_scores(table, pairs: list[tuple]) -> list[float]:
    pairs_df = table([(n, *pair) for n, pair in enumerate(pairs)], "doc_id text other")
    fingerprints_df = pairs_df.select(
        "doc_id", fingerprint("text").alias("a"), fingerprint("other").alias("b")
    )
    return [
        score
        for _, score in sorted(
            fingerprints_df.select("doc_id", containment_score("a", "b")).collect()
        )
    ]


@pytest.mark.parametrize(
    "chunker", [Chunker(), Chunker(32, 128, 200, 2), Chunker(16, 16, 16, 0)]
)
def test_chunks_match_rolling_hash_reference_on_edge_cases_and_duplicates(
    table, chunker
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5000,
        prose(1, 60_000),
        *(prose(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, prose(2, 50)), (3, "one")]
    expected = []
    for doc_id, text in rows:
        start = 0
        for chunk in reference_chunks(text, chunker):
            expected.append((doc_id, start, len(chunk)))
            start += len(chunk)
    assert_same_rows(compute_chunk_spans(table(rows), chunker).drop("chunk"), expected)


def test_containment_weights_distinct_chunks_by_length(table):
    first, second = prose(1, 300), prose(2, 300)
    pairs = [(first, first[:900] + second), (first * 3, first), (first, second)]
    chunk_sets = [[set(reference_chunks(text)) for text in pair] for pair in pairs]
    expected = [
        sum(map(len, left & right)) / sum(map(len, left)) for left, right in chunk_sets
    ]
    assert compute_containment_scores(table, pairs) == pytest.approx(expected)


def test_containment_is_shift_resistant_and_asymmetric(table):
    text = prose(1, 500)
    longer = f"x{prose(2, 701)} {text} {prose(3, 800)}"
    score, reverse_score = compute_containment_scores(
        table, [(text, longer), (longer, text)]
    )
    assert score > 0.9 and 0.2 < reverse_score < 0.3


def test_empty_texts_match_only_other_empty_texts(table):
    pairs = [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    assert compute_containment_scores(table, pairs) == [1, 0, 0, 1]


def test_normalisation_reduces_chunk_size_deviation():
    def compute_size_mse(normalisation: int) -> float:
        data = prose(1, 20_000).encode()
        ends = Chunker(16, 64, 1024, normalisation).chunk_ends(data, [len(data)])
        return sum((end - start - 64) ** 2 for start, end in pairwise(ends)) / len(ends)

    assert compute_size_mse(2) < compute_size_mse(1) < compute_size_mse(0)


def test_empty_input_returns_no_rows_and_invalid_chunk_sizes_raise(table):
    assert (
        compute_chunk_spans(table([])).collect()
        == table([]).select(fingerprint("text")).collect()
        == []
    )
    with pytest.raises(ValueError):
        Chunker(min_bytes=100, normal_bytes=50)
