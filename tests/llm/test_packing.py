import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crosstally.llm.bins import pack_bins
from crosstally.llm.packing import SequenceLimits, explode_segments, pack_sequences
from crosstally.llm.queries import packed_pieces
from crosstally.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.llm.texts import EDGE_CASE_TEXTS, prose, read_stored_rows
from tests.support.compare import assert_same_rows
from tests.support.plans import get_explain_output


def get_tokenizer_path(name: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_contiguous_sequences(segments: list) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


def unpack_token_ids(segments: list) -> dict[int, list[int]]:
    ids_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(ids_by_doc[segment.doc_id])
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    return ids_by_doc


@pytest.mark.parametrize(
    "name, by_word", [(DEFAULT_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_even_when_cache_is_full(name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(get_tokenizer_path(name), by_word, max_known_words=20)
    texts = [*EDGE_CASE_TEXTS[1:], "it's 12,5 a<|endoftext|>b ' s", prose(1, 300)]
    for batch in (texts, [], [""], texts[::-1], ["a divider \x01 and one\x01"]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == expected


def test_per_word_encoding_matches_tokenizer_on_punctuation_and_unicode(ids_of):
    rng = random.Random(1)
    fragments = [
        *"asJéßΣςя漢İ7 \n.,;:!?'-\u0301\u030c\xa0\x85",
        "'s",
        "</w>",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ]
    letters = [
        chr(code_point) for code_point in range(0x20000) if chr(code_point).isalpha()
    ]
    punctuated_texts = [
        f"a{letter}. {letter}a" for letter in [*letters[:1500], *letters[1500::20]]
    ]
    encoder = Encoder.default()
    for texts in (random_texts, punctuated_texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_pack_bins_prefers_items_matching_remaining_capacity():
    items = [("wide", (6, 1)), ("wide", (6, 1)), ("tall", (1, 6)), ("tall", (1, 6))]
    assert [sorted(bin_items) for bin_items in pack_bins(items, (7, 7), 4)] == [
        ["tall", "wide"]
    ] * 2
    items = [("first", (7, 2)), ("larger", (3, 3)), ("taller", (1, 4))]
    assert next(pack_bins(items, (10, 10), 4)) == ["first", "taller"]


def test_pack_bins_packs_all_items_with_small_pool_and_rejects_oversized_item():
    bins = list(pack_bins(((n, (n % 7 + 1,)) for n in range(100)), (8,), pool_size=3))
    assert sorted(sum(bins, [])) == list(range(100))
    with pytest.raises(ValueError):
        list(pack_bins([("huge", (9,))], (8,), 3))


def test_edge_case_and_long_texts_round_trip(table, ids_of):
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]), (None, "no id")]
    segments = explode_segments(
        pack_sequences(table(rows), Encoder.default())
    ).collect()
    assert unpack_token_ids(segments) == {
        doc_id: [*ids_of(text), 1] for doc_id, text in rows
    }
    assert (
        max(
            sum(segment.length for segment in sequence)
            for sequence in collect_contiguous_sequences(segments)
        )
        == 2048
    )


def test_all_sequence_limits_are_reached_but_not_exceeded(table, ids_of):
    # Synthetic instruction data: long prompts with short responses, the reverse, and tiny examples.
    sizes = [*[(15, 2), (1, 9)] * 30, *[(0, 0)] * 400, (90, 1), (1, 90)]
    rows = [
        (n, prose(n, prompt_len), prose(-n, response_len))
        for n, (prompt_len, response_len) in enumerate(sizes)
    ]
    examples_df = table(rows, "doc_id prompt text").coalesce(1)
    sequences_df = pack_sequences(
        examples_df, Encoder.default(), SequenceLimits(128, 6, 64), prompt="prompt"
    )
    segments = explode_segments(sequences_df).collect()

    assert unpack_token_ids(segments) == {
        n: [*ids_of(prompt), *ids_of(response), 1] for n, prompt, response in rows
    }
    n_response_tokens = sum(len(ids_of(response)) + 1 for _, _, response in rows)
    assert sum(segment.loss_tokens for segment in segments) == n_response_tokens
    sequence_totals = [
        np.sum(
            [(segment.length, 1, segment.loss_tokens) for segment in sequence], axis=0
        )
        for sequence in collect_contiguous_sequences(segments)
    ]
    assert np.max(sequence_totals, axis=0).tolist() == [128, 6, 64]
    assert {segment.doc_id for segment in segments if segment.start} == {
        len(rows) - 2,
        len(rows) - 1,
    }


def test_packing_keeps_duplicates_and_is_independent_of_row_order(table):
    rows = [(n % 20, prose(n % 20, 200)) for n in range(60)]
    first, second = (
        explode_segments(
            pack_sequences(table(input_rows).coalesce(1), Encoder.default())
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert len(first) == 60
    assert_same_rows(first, second)


def test_empty_input_returns_no_sequences(table):
    assert pack_sequences(table([]), Encoder.default()).collect() == []


def test_sample_packs_losslessly_with_little_padding_and_no_shuffle(
    spark, sample_dir, ids_of
):
    segments_df = packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_explain_output(segments_df)
    segments = segments_df.collect()
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in documents
    }
    for segment in segments:
        expected_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[segment.doc_id]),
        )
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(segment.length for segment in segments) == n_tokens
    assert n_tokens / (2048 * len(collect_contiguous_sequences(segments))) > 0.995
