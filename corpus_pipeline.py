"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage's output is materialized in the shared directory and read by the next stage, so losing an
executor only reruns tasks of the current stage. Empty input produces empty output. Extra columns
are dropped, and each operator documents how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from crosstally.llm.corpus import DOCUMENTS_SCHEMA, read_table
from crosstally.llm.mixing import plan_mix
from crosstally.llm.packing import explode_segments, pack_sequences
from crosstally.llm.pii import replace_pii, get_secret_key
from crosstally.llm.quality_classifier import QualityClassifier, is_held_out
from crosstally.llm.simhash import drop_near_duplicates
from crosstally.llm.tokens import Encoder
from crosstally.session import get_session
from crosstally.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop the documents it rejects."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return QualityClassifier.fit(docs, train_labels).keep_good(
        docs.select(*DOCUMENTS_SCHEMA)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENTS_SCHEMA))


def deidentify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for the modified documents."""
    deidentified_df = replace_pii(docs.select(*DOCUMENTS_SCHEMA), get_secret_key(spark))
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("n_chars"))
    return deidentified_df.withColumn("n_chars", n_chars).select(*DOCUMENTS_SCHEMA)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target proportions. Upsampled documents keep their ids."""
    return plan_mix(docs).whole_documents(docs.select(*DOCUMENTS_SCHEMA))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack. Each row is a document segment with its ids and sequence position."""
    return explode_segments(pack_sequences(docs, Encoder.default()))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii_surrogates", deidentify),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.corpus).write.parquet(options.output)
