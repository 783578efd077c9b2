"""Read the plant's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
