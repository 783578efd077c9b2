"""Streaming file sources that read from landing directories."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.functions.csv_fields import CsvDialect
from cyclewatch.schema import CYCLE, TABLE_SCHEMAS
from cyclewatch.sources.exports import ExtraColumns
from cyclewatch.sources.lines import locate_lines

# Results are emitted per micro-batch, so a backlog is processed in batches of roughly this size.
DEFAULT_BATCH_BYTES = 2**30


def stream_table(
    spark: SparkSession,
    inbox: str,
    table_name: str,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files in modification-time order, using the declared schema for `table_name`.

    If `batch_bytes` is None, each batch reads all new files, so the upstream producer must limit its size.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(inbox)


@dataclass(frozen=True)
class ExportStream:
    """A stream of lines from the CSV exports landing in `inbox`, with the settings needed to parse them."""

    lines: DataFrame
    inbox: str
    dialect: CsvDialect
    cycle_column: str
    extra_columns: ExtraColumns
    manifests: str | None


def stream_exports(
    spark: SparkSession,
    inbox: str,
    dialect: CsvDialect = CsvDialect(),
    cycle_column: str = CYCLE,
    extra_columns: ExtraColumns = (),
    files_per_batch: int | None = 1_000,
    manifests: str | None = None,
    **options: Any,
) -> ExportStream:
    """Stream CSV exports, accepting the same `options` as `Exports.read`. Files must land in `inbox` atomically.

    Each file is one export unless a manifest lists it as part of one. The `manifests` directory must be outside
    `inbox`, and a manifest must exist before its first part lands. `files_per_batch` only limits the ingestion rate.
    """
    dialect, file_options = dialect.with_options(options)
    if files_per_batch:
        file_options["maxFilesPerTrigger"] = files_per_batch
    lines = locate_lines(spark.readStream.options(**file_options), inbox, dialect)
    return ExportStream(lines, inbox, dialect, cycle_column, extra_columns, manifests)
