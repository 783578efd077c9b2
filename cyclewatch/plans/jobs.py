"""Scheduled batch jobs for a plant. Each job writes CSV folders and overwrites its previous output on rerun."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclewatch.functions.csv_fields import CsvDialect
from cyclewatch.models.base import AnomalyModel
from cyclewatch.operators import audit
from cyclewatch.operators.prepare import counter_column, prepare_readings
from cyclewatch.operators.spikes import detect_spikes
from cyclewatch.ordering import Ordered
from cyclewatch.ordering.runs import to_exact_pandas
from cyclewatch.plans.run import DetectionRun
from cyclewatch.schema import CYCLE, MACHINE, SERIES
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.sources.csv_tables import read_csv, write_csv, write_csv_tables
from cyclewatch.sources.exports import AS_SERIES, Exports, ExtraColumns, column_types
from cyclewatch.workspace import run_concurrently, store


class SavedRun(NamedTuple):
    """A run and its output paths. The run still exposes features, risk, thresholds, tuned drift and the model."""

    run: DetectionRun
    paths: dict[str, str]


def save_reports(run: DetectionRun, output_folder: str) -> dict[str, str]:
    """Write `event_log`, `cycle_summary` and `anomaly_report`, even if empty, and return their paths."""
    tables = {
        "event_log": run.events,
        "cycle_summary": run.verdicts,
        "anomaly_report": run.report,
    }
    return write_csv_tables(tables, output_folder)


def run_detection(
    readings: DataFrame | Ordered,
    output_folder: str,
    settings: Settings = DEFAULTS,
    model: AnomalyModel | None = None,
    statistics: Sequence[str] | None = None,
) -> SavedRun:
    """Execute a `DetectionRun` on the readings and write its reports, the input audit tables and `run_summary`."""
    run = DetectionRun(readings, settings, model, statistics, audited=True)
    spark = run.signal.rows.sparkSession
    _, audit_paths = run_concurrently(
        spark, lambda: run.verdicts, lambda: write_csv_tables(run.audit, output_folder)
    )
    report_paths, summary_path = run_concurrently(
        spark,
        lambda: save_reports(run, output_folder),
        lambda: write_csv(run.closing_counts, output_folder, "run_summary"),
    )
    return SavedRun(run, report_paths | {"run_summary": summary_path} | audit_paths)


def run_detection_on_exports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    settings: Settings = DEFAULTS,
    dialect: CsvDialect = CsvDialect(),
    extra_columns: ExtraColumns = (),
    **reader_options: Any,
) -> SavedRun:
    """Apply `run_detection` to CSV exports, treating each file as a series, and also write `Exports.reports`.

    The cycle column name comes from `settings`. `extra_columns` are passed through to the run's readings
    and risk as fields of the `extra` struct column.
    """
    exports = Exports.read(
        spark, input_path, dialect, counter_column(settings), **reader_options
    )
    run, paths = run_detection(
        exports.signal(extra_columns).stored("records"), output_folder, settings
    )
    return SavedRun(run, paths | exports.save_reports(output_folder))


def preprocess_exports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    settings: Settings = DEFAULTS,
    dialect: CsvDialect = CsvDialect(),
    extra_columns: ExtraColumns = (),
    **reader_options: Any,
) -> DataFrame:
    """Return prepared readings from CSV exports, and write the audit, segment count and rejected file tables."""
    exports = Exports.read(
        spark, input_path, dialect, counter_column(settings), **reader_options
    )
    records = exports.signal(extra_columns).stored("records")
    prepared = prepare_readings(records, settings).frame
    audits = audit.audit_tables(records, settings)
    segment_counts = audit.fill_missing_series(
        audit.count_segments(prepared, settings), audits["reading_audit"]
    )
    write_csv_tables(
        audits | {"segment_counts": segment_counts} | exports.reports, output_folder
    )
    return prepared


def find_gaps_and_spikes(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    settings: Settings = DEFAULTS,
    dialect: CsvDialect = CsvDialect(),
    extra_columns: ExtraColumns = (),
    **reader_options: Any,
) -> DataFrame:
    """Return prepared readings with spike flags from CSV exports, and write the timestamp formats used.

    Gap detection and the inrush mask depend on the parsed timestamps, so each reading is joined to its
    file's row in `Exports.time_formats`. That table is written even if no format is inferred.
    """
    exports = Exports.read(
        spark, input_path, dialect, counter_column(settings), **reader_options
    )
    write_csv_tables(
        exports.reports | {"time_formats": exports.time_formats}, output_folder
    )
    prepared = prepare_readings(
        exports.signal(extra_columns).stored("records"), settings
    ).stored_if_cut("prepared")
    return (
        detect_spikes(prepared, settings)
        .attach(exports.time_formats.withColumnsRenamed(AS_SERIES), [SERIES])
        .frame
    )


def convert_exports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    column_names: Sequence[str] = (),
    dialect: CsvDialect = CsvDialect(),
    cycle_column: str = CYCLE,
    extra_columns: ExtraColumns = (),
    **reader_options: Any,
) -> DataFrame:
    """Write exports of any dialect to `converted` as UTF-8 CSV with a header, in record order, and read it back.

    Pass `column_names` for headerless files. Only those columns are then written, with unknown ones as strings.
    """
    dialect = replace(dialect, column_names=tuple(column_names or dialect.column_names))
    exports = Exports.read(spark, input_path, dialect, cycle_column, **reader_options)
    declared_columns = exports.dialect.column_names
    records = exports.records(
        dict.fromkeys(declared_columns, "string") | column_types(extra_columns)
    )
    columns_to_drop = [
        name
        for name in (MACHINE, "date")
        if declared_columns and name not in declared_columns
    ]
    converted = store(records.drop(*columns_to_drop), "records").orderBy(*AS_SERIES)
    paths = write_csv_tables({"converted": converted} | exports.reports, output_folder)
    return read_csv(spark, paths["converted"], converted.schema)


def map_batches(
    df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply a pandas function to batches of rows with arbitrary boundaries. `schema` is the output schema.

    Unlike `mapInPandas`, this preserves nullable integer columns exactly instead of casting them to floats.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = function(to_exact_pandas(batch))
            yield pa.RecordBatch.from_pandas(
                result, schema=arrow_schema, preserve_index=False
            )

    return df.mapInArrow(transform_batches, schema)


def transform_exports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    dialect: CsvDialect = CsvDialect(),
    cycle_column: str = CYCLE,
    extra_columns: ExtraColumns = (),
    **reader_options: Any,
) -> DataFrame:
    """Apply a pandas function to CSV exports in batches, write the result to `transformed`, and read it back.

    Unusable files are listed in `rejected_files`.
    """
    exports = Exports.read(spark, input_path, dialect, cycle_column, **reader_options)
    transformed = map_batches(exports.records(extra_columns), function, schema)
    paths = write_csv_tables(
        {"transformed": transformed} | exports.reports, output_folder
    )
    return read_csv(spark, paths["transformed"], schema)
