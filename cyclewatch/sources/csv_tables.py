"""Read and write tables as folders of CSV files with headers, with a lossless round trip."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclewatch.sources import files
from cyclewatch.workspace import run_concurrently

# Use standard quoting with no trimming or truncation: Spark's defaults drop surrounding whitespace and microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Values may contain line breaks, so files are not splittable on read and must stay small.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_folder: str, name: str) -> str:
    """Write `df` to `<output_folder>/<name>`, archiving any existing output, and return that path."""
    path = files.archive_existing(df.sparkSession, output_folder, name)
    df.write.options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS).csv(path)
    return path


def write_csv_tables(
    tables: Mapping[str, DataFrame], output_folder: str
) -> dict[str, str]:
    """Write several tables concurrently and return their paths, keyed by table name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        lambda name=name: write_csv(tables[name], output_folder, name)
        for name in tables
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by `write_csv`."""
    # Use a null sentinel that matches no real value, so only unquoted empty fields are null.
    return (
        spark.read.schema(schema)
        .options(multiLine="true", nullValue="\0null\0", **_CSV_OPTIONS)
        .csv(path)
    )
