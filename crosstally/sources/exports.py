"""CSV exports for upload to external systems."""

from pyspark.sql import DataFrame

from crosstally.sources.warehouse import Warehouse

# Use RFC 4180 quoting and preserve whitespace, which Spark's CSV writer trims by default.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Write `df` as CSV files with headers, overwriting any existing export with the same name."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(warehouse.export_folder(name))
