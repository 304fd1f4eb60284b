"""Queries that run each operator over its full input table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from crosstally.llm.corpus import read_table, normalize_whitespace
from crosstally.llm.mixing import plan_mix
from crosstally.llm.packing import explode_segments, pack_sequences
from crosstally.llm.pii import replace_pii, get_secret_key
from crosstally.llm.quality_classifier import THRESHOLD, QualityClassifier, is_held_out
from crosstally.llm.quality_rules import LINE_RULES, apply_quality_rules
from crosstally.llm.repeats import remove_repeated_passages
from crosstally.llm.simhash import to_hex, group_near_duplicates
from crosstally.llm.tokens import Encoder
from crosstally.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    build_keyword_blocklist,
)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail result and cleaned text."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_chars"),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "clean_text",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences and its token id checksum."""
    sequences = pack_sequences(
        read_table(spark, sf_dir, "documents"), Encoder.default()
    )
    return explode_segments(sequences).drop("ids")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate spans removed from each document and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "removed")


def deidentified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and their positions."""
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    deidentified = replace_pii(texts, get_secret_key(spark))
    return deidentified.withColumn("n_replaced", size("surrogates").cast("bigint"))


def mixed_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and the target for its source."""
    return plan_mix(read_table(spark, sf_dir, "documents")).words_taken()


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to hostname keywords."""
    pages = read_table(spark, sf_dir, "pages")
    return filter_urls(pages, build_keyword_blocklist(pages), URL_RULES)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the labels that are not held out."""
    documents, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    classifier = QualityClassifier.fit(documents, labels.filter(~is_held_out()))
    scored = documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        classifier.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
