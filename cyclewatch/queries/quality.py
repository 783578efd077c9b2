"""Data quality queries that audit, validate and prepare the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.operators import audit, cleaning, prepare, validation
from cyclewatch.operators.features import segment_features
from cyclewatch.queries.plant import PLANT, plant_signal
from cyclewatch.schema import CURRENT, CYCLE, MACHINE, SEQ, SERIES, TIME
from cyclewatch.sources.csv_tables import write_csv
from cyclewatch.sources.tables import read_table
from cyclewatch.workspace import new_folder


def prepare_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each motor's finite readings with gap flags and segment IDs."""
    return prepare.prepare_readings(plant_signal(spark, folder, MACHINE), PLANT).frame


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distribution of each motor's sampling gaps to show its sampling rate and outages."""
    return audit.gap_summary(plant_signal(spark, folder))


def gap_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the gaps per motor above each of eight thresholds, from five seconds to the shutdown threshold."""
    return audit.gap_exceedance(plant_signal(spark, folder), PLANT)


def gap_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate gap percentiles per motor and fleet-wide, as a cheaper audit for very long series."""
    return audit.estimate_gap_percentiles(plant_signal(spark, folder))


def reading_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count zero and missing readings per motor, and write the missing readings to CSV."""
    readings = read_table(spark, folder, "readings")
    write_csv(
        audit.find_missing_readings(readings),
        new_folder(spark, "audit"),
        "missing_readings",
    )
    return audit.reading_audit(readings)


def missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings dropped during preparation, with timestamps for tracing sensor failures."""
    return audit.find_missing_readings(read_table(spark, folder, "readings"))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count segments, cycles, shutdowns and medium gaps per motor after preparation."""
    signal = plant_signal(spark, folder)
    counts = audit.count_segments(prepare.prepare_readings(signal, PLANT).frame, PLANT)
    return audit.fill_missing_series(counts, signal.rows)


def validate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Run five validation checks on each motor's raw signal and count the failing readings."""
    return validation.validate_series(read_table(spark, folder, "readings"))


def validate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each motor has model features and that no values are missing or infinite."""
    signal = plant_signal(spark, folder)
    features = segment_features(prepare.prepare_readings(signal, PLANT), PLANT)
    return validation.validate_features(
        features, signal.rows, PLANT.model.features, len(PLANT.model.features)
    )


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report all validation failures in each motor's readings and settings before a run."""
    motor_settings = read_table(spark, folder, "motor_settings")
    return validation.validation_report(
        read_table(spark, folder, "readings"), motor_settings
    )


def processor_chain_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a chain of cleaning steps to the readings so that every series passes validation."""
    clean = cleaning.chain(
        cleaning.keep_plausible, cleaning.drop_repeated_times, cleaning.number_by_time
    )
    cleaned = clean(read_table(spark, folder, "readings").drop("date"))
    return cleaned.select(SEQ, SERIES, "time_pos", TIME, MACHINE, CYCLE, CURRENT)
