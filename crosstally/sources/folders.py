"""Path and scratch directory utilities for any Hadoop-compatible file system."""

import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def validate_folder_name(value: object) -> str:
    """Return `value` as a folder name. Raise on unsafe names to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name := str(value)):
        raise ValueError(f"{name!r} cannot name a folder")
    return name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths matching a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path matching a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[0].getPath().toString() if matches else None


def find_parquet_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any Parquet file in `directory`, or None if there are none."""
    return find_first_match(spark, f"{directory}/*.parquet")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless `path` already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/crosstally-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir
