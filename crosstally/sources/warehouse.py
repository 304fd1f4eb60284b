"""The root directory for tables, exports and streaming checkpoints."""

from pyspark.sql import SparkSession

from crosstally.sources.folders import create_scratch_dir, validate_folder_name
from crosstally.sources.tables import Table, TableSpec


class Warehouse:
    """A directory on storage accessible to all executors, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = str(root_dir).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark))

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`."""
        return Table(
            self.spark, f"{self.folder}/{validate_folder_name(spec.name)}", spec
        )

    def export_folder(self, name: str) -> str:
        """Return the output directory for a file export to an external system."""
        return f"{self.folder}/exports/{validate_folder_name(name)}"

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint directory for a streaming query."""
        return f"{self.folder}/checkpoints/{validate_folder_name(name)}"
