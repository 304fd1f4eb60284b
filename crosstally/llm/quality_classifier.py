"""Train a text quality classifier on labelled documents to filter training data.

Scores depend only on text statistics. Training uses all labelled rows and shuffles only their
features, never the text. A Bloom filter on the labelled ids avoids computing features for
unlabelled documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from crosstally.functions.columns import ColumnOrName, as_column, null_as_false
from crosstally.llm.bloom import BloomFilter
from crosstally.llm.discriminant import SHRINKAGE, Discriminant, fit_discriminant
from crosstally.llm.text_statistics import STATISTICS, text_statistics
from crosstally.operators.joins import lookup_join

THRESHOLD = 0.7
N_FOLDS = 4
HELD_OUT_FOLD = 2


@dataclass(frozen=True)
class QualityClassifier:
    """A quadratic discriminant classifier over text statistics. Picklable and a few kilobytes in size."""

    discriminant: Discriminant

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE
    ) -> "QualityClassifier":
        """Train on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `quality` 0 or 1).

        Null ids and null labels are ignored. If a document has multiple labels, the lowest is used.
        Duplicate documents count as separate examples. Every text scores 1 if there are no negative
        examples, and 0 if there are only negative examples.
        """
        doc_key = col("doc_id").cast("bigint")
        label_by_id = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
        bloom_filter = BloomFilter.of_any_size(labels.select(doc_key.alias("key")))
        candidates = documents.filter(bloom_filter.admits(doc_key))
        features = candidates.select(
            "doc_id", text_statistics("text").alias("features")
        )
        examples = lookup_join(features, label_by_id, ["doc_id"], "inner")
        return cls(fit_discriminant(examples, len(STATISTICS), shrinkage))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text of any length is high quality. Null is treated as empty."""
        return self.discriminant.score(text_statistics(text))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose `text` scores at least `threshold`, preserving all columns."""
        return documents.filter(self.score("text") >= threshold)


def is_held_out(doc_id: ColumnOrName = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout set used for evaluation."""
    return null_as_false(
        crc32(as_column(doc_id).cast("string")) % N_FOLDS == HELD_OUT_FOLD
    )
