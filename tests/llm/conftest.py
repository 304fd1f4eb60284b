from collections.abc import Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    key row size kind value task sender fingerprint component_id first leader place kept words lines
    n_words features label score host path rule verdict part turns prompt start offset copy weight
    target taken epoch slot block at new redrawn _band _entry_key utm.medium
""".split()
_NUMERIC_COLUMNS = {"doc_id", "page_id", "conv_id", "turn", "n_chars", "quality"}


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from tuples, always adding extra columns to expose name collisions."""

    def create_df(rows: Iterable[tuple], names: str = "doc_id text") -> DataFrame:
        rows = list(rows)
        columns = {
            name: pa.array(
                [row[i] for row in rows],
                "int64" if name in _NUMERIC_COLUMNS else "string",
            )
            for i, name in enumerate(names.split())
        }
        extra_cols = [
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in columns
        ]
        return spark.createDataFrame(pa.table(columns)).select("*", *extra_cols)

    return create_df
