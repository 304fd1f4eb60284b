import random
import re
from collections import Counter

import pytest

from crosstally.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    first_failed_rule,
)
from crosstally.llm.queries import cleaned_documents
from tests.llm.texts import EDGE_CASE_TEXTS, junk, prose, read_stored_rows, words
from tests.support.compare import assert_same_rows
from tests.support.plans import get_explain_output

BASE_METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = re.findall("[#*$%&|<>]", text or "")
    failed = len(doc_words) < 50 or 2 * len(repeated) > len(doc_words)
    metrics = (
        len(doc_words),
        len("".join(doc_words)),
        len(symbols),
        len(lines) - len(set(lines)),
    )
    return doc_id, *metrics, len(repeated), failed


def test_base_metrics_match_brute_force_on_edge_cases_and_duplicates(table):
    rng = random.Random(1)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "ab ", "<\n"], k=n)) for n in range(80)
    ]
    long_texts = ["word " * 200_000, prose(1, 30_000)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *small_vocab_texts, *long_texts]),
        (None, "a b"),
        (3, "one"),
    ]
    result_df = apply_quality_rules(table(rows))
    assert_same_rows(
        result_df.select(*BASE_METRIC_COLUMNS),
        [reference_base_metrics(*row) for row in rows],
    )


def test_labels_each_line_with_first_failed_rule(table):
    expected = {
        "A plain sentence.": None,
        'She said "stop!"': None,
        "One sentence ends. The next is cut": None,
        "这是一句话。": None,
        "Choose a | b, and go on.": None,
        " \t": None,
        "Going home.": None,
        "A heading without an end": "punctuation",
        "version 3.5 of it": "punctuation",
        "BUY!! NOW!! VERY!! CHEAP!! YES!!": "punctuation",
        "« Back to top »": "navigation",
        "News | Sport | Weather.": "navigation",
        "Shop > Shoes > Boots": "navigation",
        "Imprint | Privacy Policy | Help": "boilerplate",
        "© 2020 Somebody. All rights reserved.": "boilerplate",
        "An essay may well discuss a privacy policy. " * 6: None,
    }
    lines_df = table(enumerate(expected))
    assert (
        dict(lines_df.select("text", first_failed_rule(lines_df.text)).collect())
        == expected
    )


@pytest.mark.parametrize("menu_words, kept", [(0, True), (10, True), (100, False)])
def test_removes_failed_lines_and_rejects_documents_over_removal_limit(
    table, menu_words, kept
):
    body = prose(1, 100)
    menu = junk(4, menu_words).replace("\n", " ")
    text = "\n".join(filter(None, [menu, body, "All rights reserved."]))
    (row,) = apply_quality_rules(table([(1, text)])).collect()
    assert (row.clean_text, row.kept, row.base_failed) == (body, kept, False)
    assert row.lost_chars == len("".join(words(menu))) + len("Allrightsreserved.")
    assert (row.n_boilerplate_lines, row.n_navigation_lines) == (1, int(menu_words > 0))


def test_removal_limit_is_inclusive(table):
    rules = QualityRules(boilerplate=(), navigation=(), min_words=1, max_lost_share=0.5)
    result_df = apply_quality_rules(
        table([(1, "abc.\nabcd"), (2, "abc.\nabcde")]), rules
    )
    assert_same_rows(result_df.select("doc_id", "kept"), [(1, True), (2, False)])


def test_empty_input_returns_no_rows(table):
    assert apply_quality_rules(table([])).collect() == []


def test_keeps_good_documents_and_rejects_junk_on_sample(spark, sample_dir):
    result_df = cleaned_documents(spark, sample_dir)
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result_df.select(*BASE_METRIC_COLUMNS),
        [reference_base_metrics(*row) for row in documents],
    )
    kept_by_id = dict(
        result_df.filter("not base_failed").select("doc_id", "kept").collect()
    )
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        kept_by_id[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in kept_by_id
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_filter_on_kept_avoids_python_udfs_shuffles_and_recomputation(
    spark, sample_dir
):
    plan = get_explain_output(cleaned_documents(spark, sample_dir).filter("kept"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("xxhash64") == 1
