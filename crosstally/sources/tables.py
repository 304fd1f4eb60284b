"""Parquet tables that support load, append, overwrite and upsert operations.

All writes use Spark's built-in writer. Partitions are replaced with dynamic partition
overwrite: new files are staged and committed only after every task has succeeded. A job can
therefore read the partitions it overwrites, and a failed job leaves them unchanged. Unpartitioned
tables have no such guarantee: they are truncated first and must be rewritten after a failure.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from crosstally.functions.columns import null_as_false, quoted
from crosstally.sources import folders
from crosstally.sources.schemas import Columns, SchemaError, to_ddl
from crosstally.sources.scratch import cached, materialize

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Matches data files, partition directories, the batch success marker and the streaming log.
_WRITE_MARKER_GLOB = "{[!_.]*,_SUCCESS,_spark_metadata}"
# Marker file for a partition whose first data file is empty.
_EMPTIED = "_EMPTIED"

_log = logging.getLogger(__name__)


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class PartitionKey:
    """A partition column: either a table column or an expression over the table's columns."""

    name: str
    kind: str
    expression: str


def partition_by_column(name: str, data_type: str = "date") -> PartitionKey:
    """Partition by a column of dates, numbers or simple strings."""
    return PartitionKey(name, data_type, name)


def partition_by_day(time_col: str) -> PartitionKey:
    """Partition by the day of a timestamp column."""
    return PartitionKey("day", "date", f"cast({time_col} as date)")


def partition_by_month(time_col: str) -> PartitionKey:
    """Partition by the month of a date or timestamp column."""
    return PartitionKey("month", "date", f"trunc(cast({time_col} as date), 'month')")


def partition_by_hash(key: str, buckets: int) -> PartitionKey:
    """Partition into a fixed number of hash buckets, for upsert keys that contain no date."""
    return PartitionKey("bucket", "bigint", f"pmod(xxhash64({key}), {buckets})")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. Without `columns`, the first write sets the schema.

    `rebalance` shuffles the rows so that a small partition gets one file and a large one is spread
    over many tasks. Without it, each task writes one file for every partition it has rows for.

    `fold` enables merge-on-read: reads combine the rows for each key, so an upsert is just a
    `load`. It must be insensitive to order and duplicates, and a key's rows must share a partition.
    """

    name: str
    columns: Columns | None = None
    partition_by: Sequence[PartitionKey] = ()
    rebalance: bool = True
    fold: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Table:
    """A Parquet table. Partitions are identified by a value, or by a tuple for multiple keys."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def exists(self) -> bool:
        """Return whether any write succeeded, even if empty. Failures leave only a directory."""
        return (
            folders.find_first_match(self.spark, f"{self.path}/{_WRITE_MARKER_GLOB}")
            is not None
        )

    def require(self) -> "Table":
        """Return this table, or raise `MissingTableError` if it does not exist."""
        if not self.exists():
            raise MissingTableError(
                f"Table {self.spec.name} does not exist at {self.path}"
            )
        return self

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.require()._scan([self.path])

    def read_partitions(self, partitions: Iterable) -> DataFrame:
        """Read the given partitions without listing the others. Missing ones are read as empty."""
        return self._scan(
            [path for path in self._folders(partitions) if self._holds(path)]
        )

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Return the distinct partition values of the rows in `df`."""
        keys = [expr(key.expression).alias(key.name) for key in self.spec.partition_by]
        return [tuple(partition) for partition in df.select(*keys).distinct().collect()]

    def filled_partitions(self) -> list[str]:
        """List non-empty, non-null partitions as strings. Requires a single partition key."""
        [key] = self.spec.partition_by
        paths = folders.glob_paths(self.spark, f"{self.path}/{key.name}=*")
        values = [
            path.rpartition("=")[2] for path in paths if self._file_with_rows(path)
        ]
        return [value for value in values if value != _NULL_PARTITION]

    def is_blank(self) -> bool:
        """Return whether the table is missing or empty."""
        return not self.exists() or self.read().isEmpty()

    def create(self, df: DataFrame) -> None:
        """Initialize the table from `df`, unless it already contains rows."""
        if self.is_blank():
            self.load(df)

    def load(self, df: DataFrame) -> None:
        """Append rows by column name, creating the table if needed. Never truncates."""
        if self.spec.columns is None and self.exists():
            df = self._arranged(df, dict(self.read().dtypes))
        self._writer(df).mode("append").parquet(self.path)
        _log.info("Added rows to %s", self.path)

    def load_new(
        self, df: DataFrame, keys: Sequence[str], partitions: Iterable | None = None
    ) -> None:
        """Like `load`, but skip rows whose keys already exist, using null-safe equality.

        Pass the `partitions` of `df` to restrict the key lookup to those partitions.
        """
        if self.exists():
            existing_df = (
                self.read() if partitions is None else self.read_partitions(partitions)
            )
            existing_keys = existing_df.select(*keys).distinct()
            join_conditions = [df[key].eqNullSafe(existing_keys[key]) for key in keys]
            df = df.join(existing_keys, join_conditions, "left_anti")
        self.load(df)

    def append(self, df: DataFrame) -> None:
        """Append rows by column name. The table must already exist."""
        self.require().load(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, creating it if needed."""
        if self.spec.partition_by:
            pattern = "/".join(f"{key.name}=*" for key in self.spec.partition_by)
            self._overwrite(
                df, folders.glob_paths(self.spark, f"{self.path}/{pattern}")
            )
        else:
            self._writer(df).mode("overwrite").parquet(self.path)
        _log.info("Replaced %s", self.path)

    def replace_partitions(self, df: DataFrame, partitions: Iterable) -> None:
        """Overwrite the given partitions with `df`, truncating any that receive no rows."""
        partition_paths = self._folders(partitions)
        self._overwrite(df, partition_paths)
        _log.info("Replaced %d partition(s) of %s", len(partition_paths), self.path)

    def replace_where(
        self, df: DataFrame, condition: Column, partitions: Iterable
    ) -> None:
        """Replace the rows matching `condition` with `df`. Both must lie within `partitions`."""
        partitions = set(partitions)
        retained_df = self.read_partitions(partitions).filter(~null_as_false(condition))
        self.replace_partitions(retained_df.unionByName(df), partitions)

    def replace_changed(self, df: DataFrame) -> None:
        """Like `replace`, but rewrite only changed partitions. Requires a single partition key."""
        if not self.exists():
            self.replace(df)
            return
        df = materialize(self._arranged(df, self.spec.columns))
        existing_df = self.read()
        changed = self.partitions_of(
            df.exceptAll(existing_df).union(existing_df.exceptAll(df))
        )
        [key] = self.spec.partition_by
        literals = [array(lit(value).cast(key.kind)) for (value,) in changed]
        self.replace_partitions(
            df.filter(array(expr(key.expression)).isin(literals)), changed
        )

    def compact(self) -> None:
        """Compact the table into fewer files, persisting the merge-on-read result for each key."""
        self.replace(self.read())

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite only the partitions in `changes`, with `merge_fn(existing rows, changes)`."""
        with cached(changes):
            affected = self.partitions_of(changes)
            self.replace_partitions(
                merge_fn(self.read_partitions(affected), changes), affected
            )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by `keys`, which must determine the partition."""

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                updates_df
            )

        self.merge(changes, apply_upsert)

    def _holds(self, path: str) -> bool:
        return folders.exists(self.spark, path)

    def _file_with_rows(self, partition_path: str) -> str | None:
        """Return one of the partition's data files, or None if the partition is empty."""
        if self._holds(f"{partition_path}/{_EMPTIED}"):
            if len(folders.glob_paths(self.spark, f"{partition_path}/*.parquet")) == 1:
                return None
        return folders.find_parquet_file(self.spark, partition_path)

    def _folders(self, partitions: Iterable) -> list[str]:
        def build_partition_path(partition: object) -> str:
            values = partition if isinstance(partition, tuple) else (partition,)
            segments = [
                f"{key.name}={_NULL_PARTITION if value is None else folders.validate_folder_name(value)}"
                for key, value in zip(self.spec.partition_by, values, strict=True)
            ]
            return "/".join([self.path, *segments])

        return [build_partition_path(partition) for partition in partitions]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if self.spec.columns is None:
            return self.spark.read.parquet(*paths)
        if not paths:
            return self._no_rows(self.spec.columns)
        schema = to_ddl(
            {**self.spec.columns, **{k.name: k.kind for k in self.spec.partition_by}}
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*paths).select(*map(quoted, self.spec.columns))
        return self.spec.fold(df) if self.spec.fold else df

    def _no_rows(self, columns: Columns) -> DataFrame:
        null_cols = [
            lit(None).cast(dtype).alias(name) for name, dtype in columns.items()
        ]
        return self.spark.range(1).select(*null_cols).limit(0)

    def _arranged(self, df: DataFrame, columns: Columns) -> DataFrame:
        if mismatched := set(df.columns) ^ set(columns):
            raise SchemaError(
                f"{self.spec.name}: rows and table differ in {sorted(mismatched)}"
            )
        return df.select(
            *(col(quoted(name)).cast(dtype) for name, dtype in columns.items())
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.spec.columns is not None:
            df = self._arranged(df, self.spec.columns)
        partition_cols = {
            key.name: expr(key.expression) for key in self.spec.partition_by
        }
        if not partition_cols:
            return df.write
        df = df.withColumns(partition_cols)
        if self.spec.rebalance:
            df = df.hint("rebalance", *partition_cols)
        return df.write.partitionBy(*partition_cols)

    def _overwrite(self, df: DataFrame, partition_paths: Sequence[str]) -> None:
        old_files = {path: self._file_with_rows(path) for path in partition_paths}
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)
        # Dynamic overwrite leaves stale files in partitions that received no rows. Truncate those.
        keys = [key.name for key in self.spec.partition_by]
        for path, old_file in old_files.items():
            if old_file and self._holds(old_file):
                self._no_rows(dict(df.dtypes)).drop(*keys).write.mode(
                    "overwrite"
                ).parquet(path)
                folders.touch(self.spark, f"{path}/{_EMPTIED}")
        # It also omits the _SUCCESS marker, which `exists` needs to detect an empty table.
        folders.touch(self.spark, f"{self.path}/_SUCCESS")
