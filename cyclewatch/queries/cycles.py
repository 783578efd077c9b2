"""Queries for segment features, cycle statistics and on-demand cycle diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.operators import cycles, features, shape
from cyclewatch.operators.mergeable import LARGEST_DROP, LONGEST_RISE
from cyclewatch.operators.phases import load_phase_transform
from cyclewatch.operators.prepare import prepare_readings
from cyclewatch.queries.plant import PLANT, plant_signal
from cyclewatch.schema import CURRENT, CYCLE, MACHINE, SERIES, TIME
from cyclewatch.sources.tables import read_table


def segment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistical, temporal and spectral features for each segment with at least five readings."""
    return features.segment_features(
        prepare_readings(plant_signal(spark, folder), PLANT), PLANT
    ).drop("start_time")


def per_cycle_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-cycle summary statistics for the current, timestamp and machine columns."""
    statistics = {
        "n_readings": (CURRENT, "size"),
        "total": (CURRENT, "sum"),
        **{
            name: (CURRENT, name)
            for name in ("mean", "median", "std", "var", "min", "max")
        },
        "first_current": (CURRENT, "first"),
        "last_current": (CURRENT, "last"),
        "n_times": (TIME, "count"),
        "n_machines": (MACHINE, "nunique"),
        "first_mc": (MACHINE, "first"),
    }
    return cycles.per_cycle_stats(
        read_table(spark, folder, "readings"), statistics, PLANT
    )


def per_cycle_custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median absolute deviation and total variation of each cycle's ordered currents with NumPy."""
    aggregates = {
        "mad": cycles.MEDIAN_ABSOLUTE_DEVIATION,
        "total_variation": cycles.TOTAL_VARIATION,
    }
    return cycles.aggregate_cycles(
        read_table(spark, folder, "readings"), aggregates, PLANT
    )


def mergeable_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute named statistics and two order-dependent aggregates per cycle and over each motor's full history."""
    aggregates = {
        "n_readings": "size",
        "p95": "quantile",
        **{name: name for name in ("sem", "skew", "prod")},
        "largest_drop": LARGEST_DROP,
        "longest_rise": LONGEST_RISE,
    }
    statistics = {name: (CURRENT, statistic) for name, statistic in aggregates.items()}
    return cycles.cycle_and_series_stats(
        read_table(spark, folder, "readings"), statistics, PLANT, quantile=0.95
    )


def whole_cycle_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Split each cycle into idle, steady and high-load phases using a grouped transform over the full cycle."""
    return cycles.transform_cycles(
        read_table(spark, folder, "readings"), load_phase_transform(), PLANT
    )


def cycle_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw trace of each requested cycle."""
    requests = read_table(spark, folder, "cycle_requests")
    return cycles.cycle_traces(read_table(spark, folder, "readings"), requests, PLANT)


def cycle_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the level, early and late means, and rise and fall slopes of each cycle."""
    return cycles.cycle_diagnostics(read_table(spark, folder, "readings"), PLANT)


def inspect_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return diagnostics for each requested cycle, including requests with no matching cycle."""
    requests = read_table(spark, folder, "cycle_requests")
    return cycles.inspect_cycles(read_table(spark, folder, "readings"), requests, PLANT)


def compare_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Join the labelled lists of requested cycles to their per-cycle statistics."""
    requests = read_table(spark, folder, "cycle_requests")
    return cycles.compare_cycles(
        read_table(spark, folder, "readings"), requests, PLANT
    ).select(
        "request_id",
        SERIES,
        F.col(CYCLE).alias("cycle"),
        "label",
        "length",
        "mean",
        "std",
        "min",
        "max",
    )


def normalize_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each cycle to 100 points, one row per point, so cycles of different lengths are comparable."""
    resampled = shape.normalize_cycles(plant_signal(spark, folder), PLANT)
    return resampled.select(
        SERIES, CYCLE, F.posexplode_outer("points").alias("pos", "y")
    )


def shape_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cycle's template (the mean shape of its motor's last 20 cycles), one row per point."""
    templates = shape.shape_templates(plant_signal(spark, folder), PLANT)
    points = templates.select(
        SERIES,
        CYCLE,
        "n_cycles",
        F.posexplode_outer("template").alias("pos", "template"),
    )
    return points.select(SERIES, CYCLE, "pos", "n_cycles", "template")
