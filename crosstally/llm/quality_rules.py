"""Rule-based quality filtering: remove lines that fail a rule, then evaluate the document.

All logic uses row-level column expressions, so there is no shuffle and no Python runs in the tasks.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crosstally.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    coalesce_empty,
    extract_words,
)
from crosstally.llm.expressions import expand_struct, let, array_sum

LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "uses cookies",
    "©",
)
# Link and button labels.
NAVIGATION_PHRASES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PUNCT_OR_SYMBOL_PATTERN = r"[\p{P}\p{S}]"
_MENU_SEPARATOR_PATTERN = (
    f"[|>»›•·](?![^{WHITESPACE_CHARS}])(?<![^{WHITESPACE_CHARS}].)"
)
_SENTENCE_END_PATTERN = f"[.!?…؟।][\"'”’»)]?(?![^{WHITESPACE_CHARS}])|[。！？]"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. A line fails on the first matching rule below.

    - boilerplate: contains a boilerplate phrase and has at most `max_notice_chars` characters.
    - navigation: is a navigation label or a menu. A menu has two or more separators such as `|`,
      and at least one per `max_menu_item_chars` characters.
    - punctuation: has no sentence terminator, or its punctuation and symbol count exceeds both
      `free_marks` and `max_mark_share` of its length.
    """

    boilerplate: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    navigation: Sequence[str] = NAVIGATION_PHRASES
    max_menu_item_chars: int = 30
    free_marks: int = 8
    max_mark_share: float = 0.2
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each row of `documents` (`doc_id`, `text`) and compute its quality metrics and flags.

    Original text columns: `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in
    repeated trigrams), and `base_failed` (too few words, or too many repeated words).

    Cleaning columns: `n_<rule>_lines` for each rule, `lost_chars` (code points in removed words)
    and `clean_text`. A document is `kept` unless it failed the base checks or lost too much text.

    Blank lines pass all rules. Null text is treated as empty, so its counts are 0 and it is too
    short. Each row is evaluated independently, regardless of id, in O(n log n) time for length n.
    """
    metrics = let(
        coalesce_empty("text"), lambda text: _compute_text_metrics(text, rules)
    )
    metrics_df = documents.select("doc_id", expand_struct(metrics))
    metrics_df = metrics_df.select("doc_id", "words.*", "n_symbols", "lines.*")
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    within_loss_limit = col("lost_chars") <= rules.max_lost_share * col("word_chars")
    flagged_df = metrics_df.withColumn("base_failed", is_too_short | is_repetitive)
    return flagged_df.withColumn("kept", ~col("base_failed") & within_loss_limit)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all of them."""
    length = F.length(line)
    is_short = length <= rules.max_notice_chars
    is_boilerplate = is_short & lower(line).rlike(
        _build_phrase_pattern(rules.boilerplate)
    )
    is_nav_label = is_short & lower(line).rlike(
        rf"(?U)^\W*+{_build_phrase_pattern(rules.navigation)}\W*$"
    )
    min_separators = greatest(lit(2), length / rules.max_menu_item_chars)
    max_marks = greatest(lit(rules.free_marks), length * rules.max_mark_share)
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_boilerplate, "boilerplate")
        .when(
            is_nav_label
            | (_count_matches(line, _MENU_SEPARATOR_PATTERN) >= min_separators),
            "navigation",
        )
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN)
            | (_count_matches(line, _PUNCT_OR_SYMBOL_PATTERN) > max_marks),
            "punctuation",
        )
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the array.

    Trigrams are first sorted as integers (hash in the high bits, position in the low bits), which is
    several times faster than sorting strings. Only trigrams with matching hashes are compared as text.
    """
    position_mask = 2**_POSITION_BITS - 1

    def encode_trigram(word: Column, start: Column) -> Column:
        digest = xxhash64(word, words[start + 1], words[start + 2])
        return shiftleft(digest, _POSITION_BITS).bitwiseOR(start)

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(position_mask).cast("int")
        trigram = concat_ws(" ", F.slice(words, start + 1, 3))
        return struct(trigram.alias("window"), start.alias("start"))

    codes = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_trigram
    )
    candidates = _find_duplicates(codes, lambda code: shiftright(code, _POSITION_BITS))
    duplicates = _find_duplicates(
        transform(candidates, decode_trigram), lambda trigram: trigram.window
    )
    word_positions = transform(
        duplicates, lambda trigram: array(*(trigram.start + n for n in range(3)))
    )
    return size(array_distinct(flatten(word_positions))).cast("bigint")


def _compute_text_metrics(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return struct(line.alias("text"), first_failed_rule(line, rules).alias("rule"))

    return struct(
        let(extract_words(text), _compute_word_metrics).alias("words"),
        _count_matches(text, _SYMBOL_PATTERN).cast("bigint").alias("n_symbols"),
        let(transform(split(text, "\n"), classify_line), _compute_line_metrics).alias(
            "lines"
        ),
    )


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        _count_chars(words).alias("word_chars"),
        count_repeated_words(words).alias("n_repeat_words"),
    )


def _compute_line_metrics(lines: Column) -> Column:
    def count_violations(rule: str) -> Column:
        return array_sum(lines, lambda line: line.rule.eqNullSafe(rule).cast("int"))

    non_blank_lines = F.filter(lines.text, lambda line: line.rlike(WORD_PATTERN))
    n_duplicates = let(
        non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
    )
    failed_lines = F.filter(lines, lambda line: line.rule.isNotNull())
    passed_lines = F.filter(lines, lambda line: line.rule.isNull())
    return struct(
        n_duplicates.cast("bigint").alias("n_dup_lines"),
        *(count_violations(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        array_sum(
            failed_lines, lambda line: _count_chars(extract_words(line.text))
        ).alias("lost_chars"),
        concat_ws("\n", passed_lines.text).alias("clean_text"),
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Equal keys must be adjacent after sorting."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_adjacent_duplicates)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_chars(words: Column) -> Column:
    return F.length(concat_ws("", words)).cast("bigint")


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(re.escape(phrase.lower()) for phrase in phrases) or '(?!)'})"
