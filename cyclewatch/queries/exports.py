"""Jobs that process CSV exports from portable loggers, read from the `export_lines` archive table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cyclewatch.operators.audit import fill_missing_series, reading_audit
from cyclewatch.operators.fusion import SUMMARY_COLUMNS, VOTE_COLUMNS
from cyclewatch.operators.validation import PLAUSIBLE_CURRENT
from cyclewatch.plans import jobs
from cyclewatch.queries.plant import PLANT
from cyclewatch.schema import CYCLE, SERIES
from cyclewatch.sources.csv_tables import read_csv
from cyclewatch.sources.exports import AS_FILES, AS_SERIES, Exports
from cyclewatch.sources.tables import table_path
from cyclewatch.workspace import new_folder


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed readings in file order. Invalid values become null, and rejected files are logged."""
    exports = Exports.read(spark, table_path(folder, "export_lines"))
    exports.log_rejected()
    return exports.records()


def export_reading_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count zero readings, missing readings and missing timestamps per accepted export to identify faulty loggers."""
    exports = Exports.read(spark, table_path(folder, "export_lines"))
    accepted_files = exports.accepted.withColumnsRenamed(AS_SERIES)
    return fill_missing_series(
        reading_audit(exports.signal().rows), accepted_files
    ).withColumnsRenamed(AS_FILES)


def preprocess_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each export, drop missing readings, and split it into segments with gap flags."""
    prepared = jobs.preprocess_exports(
        spark, table_path(folder, "export_lines"), new_folder(spark, "audit"), PLANT
    )
    return prepared.drop("date").withColumnsRenamed(AS_FILES)


def csv_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run detection on the exports, write the reports, and return the saved summary with each cycle's rank."""
    output_folder = new_folder(spark, "reports")
    run, paths = jobs.run_detection_on_exports(
        spark, table_path(folder, "export_lines"), output_folder, PLANT
    )
    summary = read_csv(spark, paths["cycle_summary"], run.verdicts.schema)
    ranks = read_csv(spark, paths["anomaly_report"], run.report.schema).select(
        SERIES, CYCLE, "report_rank"
    )
    ranked = summary.join(ranks, [SERIES, CYCLE], "left")
    return ranked.select(
        SERIES, CYCLE, *SUMMARY_COLUMNS, *VOTE_COLUMNS, "report_rank"
    ).withColumnsRenamed(AS_FILES)


def chunked_csv_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Flag idle and in-range readings by applying a pandas function to the exports in batches."""

    def add_reading_flags(batch: pd.DataFrame) -> pd.DataFrame:
        non_null = batch.dropna(subset="current")
        return non_null.assign(
            idle=non_null["current"] == 0,
            in_range=non_null["current"].between(*PLAUSIBLE_CURRENT),
        )

    schema = (
        "file_id bigint, record_no bigint, datetime timestamp_ntz, mc string, cycle_counter bigint, "
        "current double, idle boolean, in_range boolean"
    )
    output_folder = new_folder(spark, "transformed")
    return jobs.transform_exports(
        spark,
        table_path(folder, "export_lines"),
        output_folder,
        add_reading_flags,
        schema,
    )
