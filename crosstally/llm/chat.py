r"""Format conversations as training transcripts using only native Spark expressions.

    <|im_start|>user
    Hello<|im_sep|>Are you there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Adjacent turns with the same role are merged into one message, separated by `<|im_sep|>`. Every
special token starts with `<|`. In roles and texts, `<|` is escaped as `<\|`, `<\|` as `<\\|` and so
on, so content is never mistaken for a special token and `parse_turns` recovers every turn exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
)

from crosstally.functions.columns import ColumnOrName, as_column
from crosstally.llm.corpus import coalesce_empty
from crosstally.llm.expressions import expand_struct, let
from crosstally.llm.offsets import with_offsets
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# Encodes a newline inside a role, since a literal newline terminates the role header.
NEWLINE_TOKEN = "<|newline|>"
LOSS_ROLES = ("assistant",)
TURNS_PER_PART = 512

_TURN_COLUMNS = ["turn", "role", "text"]
_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


def escape(text: Column) -> Column:
    """Escape every sequence in the text that could start a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = LOSS_ROLES,
    loss_on_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) as `transcript` and `loss_spans`.

    The spans (zero-based `start` and `length`, in code points) cover the texts of the `loss_roles`.
    With `loss_on_end`, they also cover the end tokens of those messages.

    Returns one row per `conv_id` and `part`, where `part` ranges from 0 to `n_parts` - 1. Every
    part but the last has `turns_per_part` turns, regardless of turn numbering. Only conversations
    longer than that are split across tasks; concatenate their parts in order to get the full
    transcript. Each part starts a new message.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation.
    Null turn numbers sort last. Ties are broken by role and text, and duplicate rows are kept.
    """
    if turns_per_part < 1:
        raise ValueError("A part has one turn at least")
    normalized_turns = turns.select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    message_fragments = transform(
        _merge_adjacent_turns(col("turns")),
        lambda message: _build_fragments(
            message, message.role.isin(list(loss_roles)), loss_on_end
        ),
    )
    formatted = expand_struct(let(flatten(message_fragments), _concat_fragments))
    return _collect_parts(normalized_turns, turns_per_part).select(
        "conv_id", "part", "n_parts", formatted
    )


def parse_turns(transcript: ColumnOrName) -> Column:
    """Parse a transcript into an array of (`role`, `text`) structs, one per turn."""

    def parse_message(header_and_body: Column) -> Column:
        role = unescape(replace(header_and_body[0], lit(NEWLINE_TOKEN), lit("\n")))
        return transform(
            split(header_and_body[1], re.escape(SEPARATOR)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    message_pattern = lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    messages = regexp_extract_all(as_column(transcript), message_pattern, 1)
    return flatten(
        transform(messages, lambda msg: let(split(msg, "\n", 2), parse_message))
    )


def extract_loss_text(transcript: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape(substring(transcript, span.start + 1, span.length))

    return concat_ws("", transform(loss_spans, extract_span))


def _collect_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect sorted `turns` per `conv_id` and `part`. Short conversations need one shuffle."""
    part_counts = turns.groupBy("conv_id").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    long_conversations = materialize(part_counts.filter(col("n_parts") > 1))
    short_conversations = (
        lookup_join(
            turns, long_conversations, ["conv_id"], "left_anti", nulls_match=True
        )
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("turns"))
        .withColumns({"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")})
    )
    if long_conversations.isEmpty():
        return short_conversations
    turns_to_split = lookup_join(
        turns, long_conversations, ["conv_id"], "inner", nulls_match=True
    )
    return short_conversations.unionByName(
        _split_into_parts(turns_to_split, turns_per_part)
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split turns into parts by distributed rank. Duplicates shuffle as one row with a count."""
    turn_counts = (
        turns.groupBy(*turns.columns)
        .count()
        .repartitionByRange("conv_id", *_TURN_COLUMNS)
    )
    partitioned = materialize(turn_counts.withColumn("band", spark_partition_id()))
    ranked = with_offsets(
        partitioned, ["conv_id"], col("band"), _TURN_COLUMNS, col("count")
    )

    start = col("offset")
    end = col("offset") + col("count")
    part_ids = sequence(
        floor(start / turns_per_part), floor((end - 1) / turns_per_part)
    )
    part_start = col("part") * turns_per_part
    n_copies = least(end, part_start + turns_per_part) - greatest(start, part_start)
    run = struct(
        struct(*_TURN_COLUMNS).alias("turn"), n_copies.cast("int").alias("n_copies")
    )
    runs = sort_array(collect_list(run))
    expanded_runs = transform(runs, lambda x: array_repeat(x.turn, x.n_copies))
    exploded = ranked.withColumn("part", explode(part_ids))
    return exploded.groupBy("conv_id", "part", "n_parts").agg(
        flatten(expanded_runs).alias("turns")
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (`role`, `texts`) messages."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return struct(turn.role.alias("role"), texts.alias("texts"))

        last_index = size(messages) - 1
        preceding = F.slice(messages, 1, last_index)
        last = get(messages, last_index)
        merged = array_append(
            preceding, build_message(array_append(last.texts, turn.text))
        )
        appended = array_append(messages, build_message(array(turn.text)))
        return when(last.role == turn.role, merged).otherwise(appended)

    initial_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, initial_messages, merge_turn)


def _build_fragments(message: Column, has_loss: Column, loss_on_end: bool) -> Column:
    """Build a message's text fragments, flagging those that contribute to the training loss."""

    def build_fragment(text: Column | str, in_loss: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(in_loss).alias("has_loss"))

    def format_turn(text: Column, index: Column) -> Column:
        role = replace(escape(message.role), lit("\n"), lit(NEWLINE_TOKEN))
        prefix = when(index == 0, concat(lit(START), role, lit("\n"))).otherwise(
            SEPARATOR
        )
        return array(build_fragment(prefix), build_fragment(escape(text), has_loss))

    suffix = array(build_fragment(END, has_loss & loss_on_end), build_fragment("\n"))
    return concat(flatten(transform(message.texts, format_turn)), suffix)


def _concat_fragments(fragments: Column) -> Column:
    def build_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, fragment: Column) -> Column:
        length = F.length(fragment.text).cast("bigint")
        span = struct(acc.position.alias("start"), length.alias("length"))
        spans = when(fragment.has_loss, array_append(acc.spans, span))
        return build_state(acc.position + length, spans.otherwise(acc.spans))

    initial_state = build_state(lit(0).cast("bigint"), array().cast(_SPANS_TYPE))
    return struct(
        concat_ws("", fragments.text).alias("transcript"),
        aggregate(fragments, initial_state, update_state).spans.alias("loss_spans"),
    )
