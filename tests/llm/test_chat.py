"""All chat turns in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from crosstally.llm import chat
from crosstally.llm.corpus import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, prose, read_stored_rows
from tests.support.plans import NO_BROADCAST_CONFIG, get_explain_output

COLUMNS = "conv_id turn role text"


def assert_round_trip(formatted_df, rows: list[tuple]) -> None:
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns("transcript").alias("turns"),
        chat.extract_loss_text("transcript", "loss_spans").alias("loss"),
    ).orderBy("part")
    parts = parsed_df.collect()
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row for row in rows if row[0] == conv_id]
        ordered = sorted(
            (n is None, n, role or "", text or "") for _, n, role, text in conv_rows
        )
        turns, conv_parts = [row[2:] for row in ordered], [
            p for p in parts if p.conv_id == conv_id
        ]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == turns
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert "".join(part.loss for part in conv_parts) == "".join(assistant_texts)


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant(table):
    rows = [
        (1, 7, "assistant", "b"),
        (1, 2, "user", "🙂<|x"),
        (1, 9, "assistant", "cd"),
    ]
    (default,) = chat.format_conversations(table(rows, COLUMNS)).collect()
    assert default.transcript == (
        "<|im_start|>user\n🙂<\\|x<|im_end|>\n<|im_start|>assistant\nb<|im_sep|>cd<|im_end|>\n"
    )
    (with_end,) = chat.format_conversations(
        table(rows, COLUMNS), loss_on_end=True
    ).collect()
    for row, expected in ((default, ["b", "cd"]), (with_end, ["b", "cd", chat.END])):
        assert [
            row.transcript[pos : pos + length] for pos, length in row.loss_spans
        ] == expected


def test_escapes_special_tokens_in_roles_and_texts(table):
    rng = random.Random(1)
    tokens = [
        chat.START,
        chat.END,
        chat.SEPARATOR,
        chat.NEWLINE_TOKEN,
        *"<<||\\\\>\n\r$",
        "im_end|>",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 8)))

    roles = [
        rng.choice(["user", "assistant", make_adversarial_text()]) for _ in range(500)
    ]
    rows = [(n % 60, n, role, make_adversarial_text()) for n, role in enumerate(roles)]
    assert_round_trip(chat.format_conversations(table(rows, COLUMNS)), rows)


def test_nulls_ties_duplicates_and_long_texts_round_trip(table):
    rows = [
        (1, n // 2, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)])
    ]
    rows += [(2, None, "user", "last"), (2, 0, None, "a"), (2, -1, "user", None)]
    rows += [(None, 0, "user", "no id"), *[(3, 0, "assistant", "again")] * 3]
    assert_round_trip(chat.format_conversations(table(rows, COLUMNS)), rows)


def test_splits_long_conversation_into_parts(table):
    rows = [(1, n, "assistant" if n % 3 else "user", str(n)) for n in range(2000)]
    formatted_df = chat.format_conversations(table(rows, COLUMNS), turns_per_part=100)
    assert formatted_df.count() == 20
    assert_round_trip(formatted_df, rows)


def test_short_conversation_is_not_split_regardless_of_turn_numbers(table):
    rows = [(1, turn, "user", "a") for turn in (-1, 511, 512, 1_700_000_000_000, None)]
    (result,) = chat.format_conversations(table(rows, COLUMNS)).collect()
    assert (result.part, result.n_parts) == (0, 1)
    assert (
        result.transcript
        == f"{chat.START}user\n{chat.SEPARATOR.join('aaaaa')}{chat.END}\n"
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONFIG])
def test_part_size_limit_holds_for_tied_null_and_duplicate_turns(
    table, configure, settings
):
    configure(settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, 0, "assistant", str(n)) for n in range(250)]
    rows += [(None, None, "user", str(n)) for n in range(101)]
    rows += [
        (2, 0, "user", "a"),
        *[(2, 1, "assistant", "again")] * 298,
        (2, 2, "user", "z"),
    ]
    rows += [(3, n, "user", "a") for n in range(100)]
    formatted_df = chat.format_conversations(table(rows, COLUMNS), turns_per_part=100)
    sizes_df = formatted_df.select(
        "conv_id", "part", "n_parts", F.size(chat.parse_turns("transcript"))
    )
    expected_sizes = {1: [100, 100, 50], None: [100, 1], 2: [100, 100, 100], 3: [100]}
    assert set(map(tuple, sizes_df.collect())) == {
        (conv_id, part, len(part_sizes), size)
        for conv_id, part_sizes in expected_sizes.items()
        for part, size in enumerate(part_sizes)
    }
    assert_round_trip(formatted_df, rows)


def test_empty_input_returns_no_rows(table):
    assert chat.format_conversations(table([], COLUMNS)).collect() == []


def test_sample_round_trips_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    formatted_df = chat.format_conversations(
        read_table(spark, sample_dir, "conversations")
    )
    plan = get_explain_output(formatted_df)
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )
    assert_round_trip(
        formatted_df, read_stored_rows(sample_dir, "conversations", *COLUMNS.split())
    )
