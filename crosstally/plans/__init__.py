"""Batch pipelines, with one package per domain.

In each package, `jobs` writes to a warehouse, `queries` provides the named entry points that take a
SparkSession and a data directory, and `sql/` specifies their expected results. All other modules
contain only DataFrame transformations.
"""
