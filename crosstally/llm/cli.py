"""Apply one operator to a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crosstally.llm import queries
from crosstally.llm.chat import format_conversations
from crosstally.llm.corpus import read_table
from crosstally.llm.fingerprints import fingerprint
from crosstally.llm.mixing import plan_mix
from crosstally.llm.packing import pack_sequences
from crosstally.llm.repeats import remove_repeated_passages
from crosstally.llm.tokens import Encoder
from crosstally.session import get_session
from crosstally.sources.folders import exists


def chunk_sets(spark: SparkSession, corpus: str) -> DataFrame:
    """Fingerprint each document as the set of its content-defined chunks."""
    documents = read_table(spark, corpus, "documents")
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def texts_without_repeats(spark: SparkSession, corpus: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_passages(read_table(spark, corpus, "documents"))


def mixed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Interleave documents into one stream that keeps each source at its target proportion."""
    documents = read_table(spark, corpus, "documents")
    return plan_mix(documents).whole_documents(documents)


def transcripts(spark: SparkSession, corpus: str) -> DataFrame:
    """Format each conversation as a training transcript with loss spans."""
    return format_conversations(read_table(spark, corpus, "conversations"))


def sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Tokenize the documents and pack the token ids into training sequences."""
    return pack_sequences(read_table(spark, corpus, "documents"), Encoder.default())


JOBS = {
    "filter-urls": queries.url_verdicts,
    "clean": queries.cleaned_documents,
    "score": queries.quality_scores,
    "fingerprint": chunk_sets,
    "group-duplicates": queries.near_duplicates,
    "remove-repeats": texts_without_repeats,
    "deidentify": queries.deidentified_documents,
    "mix": mixed_documents,
    "format-chats": transcripts,
    "pack": sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`. Exit with an error if the output folder already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m crosstally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("corpus", help="folder with the corpus's Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    JOBS[args.job](spark, args.corpus).write.parquet(args.output)
