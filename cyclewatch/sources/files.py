"""File and folder operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

ARCHIVE_FOLDER = "_replaced"


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the scheme, host or trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def make_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def archive_existing(spark: SparkSession, folder: str, name: str) -> str:
    """Move any existing `<folder>/<name>` into `<folder>/_replaced` with a timestamp, and return the original path."""
    folder = folder.rstrip("/")
    path = f"{folder}/{name}"
    if exists(spark, path):
        make_folder(spark, f"{folder}/{ARCHIVE_FOLDER}")
        rename(
            spark,
            path,
            f"{folder}/{ARCHIVE_FOLDER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
        )
    return path


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders created by this application."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that Hadoop deletes when the application exits."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
