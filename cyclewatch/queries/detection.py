"""Queries that run the rule-based detectors, individually or in custom configurations, and help tune thresholds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import null_to_false
from cyclewatch.operators import drift, reports, shape, spikes
from cyclewatch.operators.audit import estimate_percentiles
from cyclewatch.operators.per_motor import detect_per_motor
from cyclewatch.operators.prepare import (
    CycleProgress,
    as_single_series,
    prepare_readings,
)
from cyclewatch.ordering import Ordered
from cyclewatch.plans.composed import Stage, run_stages
from cyclewatch.plans.detectors import Detector, DropoutDetector, SpikeDetector
from cyclewatch.plans.run import flag_readings, prepare_and_flag
from cyclewatch.queries.plant import PLANT, plant_signal
from cyclewatch.schema import CURRENT, CYCLE, SEGMENT, SEQ, SERIES, TIME
from cyclewatch.settings import DEFAULTS
from cyclewatch.sources.tables import read_table

_SHAPE_THRESHOLDS = {"crit_thr": "p05", "warn_thr": "p10"}


def inrush_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's elapsed time within its cycle and whether it falls in the inrush period."""
    masked = spikes.mask_inrush(read_table(spark, folder, "readings"), PLANT)
    return masked.select(SEQ, SERIES, CYCLE, "cycle_time_sec", "inrush_mask")


def detect_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spike statistics for each reading and flag readings that are part of a sustained spike."""
    detector = SpikeDetector(PLANT)
    detected = detector.with_severity(
        detector.transform(read_table(spark, folder, "readings")), "spike_severity"
    )
    return detected.select(
        SEQ,
        SERIES,
        "inrush_mask",
        "z",
        "cycle_baseline",
        "pct_over_baseline",
        "spike_flag",
        "spike_severity",
    )


def detect_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the EWMA baseline for each reading and flag readings far above it."""
    detected = drift.detect_drift(read_table(spark, folder, "readings"), PLANT)
    return detected.select(SEQ, SERIES, "ewma", "resid", "cusum_pos", "drift_flag")


def cumulative_cusum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the CUSUM of excess current since the last shutdown to detect drift too slow to show in one reading."""
    signal = plant_signal(spark, folder).drop(CYCLE)
    detected = signal.by_length(
        lambda subset: drift.detect_cumulative_drift(subset, PLANT)
    )
    return detected.rows.select(SEQ, SERIES, "resid", "cusum", "drift_flag")


def drift_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Flag cycles whose drift is extreme for their motor. Only cycles long enough for a verdict are included."""

    def with_drift(subset: Ordered) -> Ordered:
        prepared = prepare_readings(subset, PLANT).select(
            CYCLE, SEGMENT, CURRENT, "shutdown_break"
        )
        return drift.detect_drift(prepared.stored_if_cut("prepared"), PLANT)

    detected = plant_signal(spark, folder).by_length(with_drift)
    detected = detected.select(CYCLE, SEGMENT, "ewma", "cusum_pos").stored("drift")
    segment_sizes = (
        detected.rows.dropna(subset=[CYCLE]).groupBy(SERIES, CYCLE, SEGMENT).count()
    )
    eligible_cycles = (
        segment_sizes.where(F.col("count") >= PLANT.min_segment_length)
        .select(SERIES, CYCLE)
        .distinct()
    )
    return drift.tune_drift(detected, eligible_cycles, PLANT)


def detect_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Score each cycle against its motor's rolling shape template and assign severities to the least similar."""
    return shape.detect_shape(plant_signal(spark, folder), PLANT).withColumnsRenamed(
        _SHAPE_THRESHOLDS
    )


def shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each motor's shape score distribution, thresholds and flagged cycle counts."""
    signal = plant_signal(spark, folder)
    profile = reports.score_profile(
        shape.detect_shape(signal, PLANT), "shape_corr", "shape_severity", signal.sizes
    )
    return profile.withColumnsRenamed(
        {"n_values": "n_cycles", **_SHAPE_THRESHOLDS}
    ).select(
        SERIES,
        "n_cycles",
        "mean",
        "std",
        "min",
        "p05",
        "p10",
        "p25",
        "p50",
        "p75",
        "max",
        "n_warn",
        "n_critical",
    )


def custom_detector_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dropouts, where current stays near zero for two seconds, using a custom `Detector`."""
    detector = DropoutDetector(PLANT)
    detected = detector.with_severity(
        detector.transform(read_table(spark, folder, "readings"))
    )
    return detected.select(SEQ, SERIES, "run_length", "dropout_flag", "severity")


class _UndervoltageDetector(Detector):
    """Flag supply voltage more than 10% below 400 V, on lines whose loggers record voltage."""

    flag_column = "undervoltage_flag"
    required_columns = ("voltage",)

    def detect(self, readings: DataFrame) -> DataFrame:
        return readings.withColumn(
            self.flag_column, null_to_false(F.col("voltage") < 360)
        )


def composed_detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a sequence of named stages: spikes, a custom voltage detector, drift, and a model fitted during the run.

    These loggers do not record voltage, so that stage is reported as failed while the others still run.
    """
    stages = [
        Stage("spike", {"spike": {"z_threshold": 2.5}}),
        "undervoltage",
        "drift",
        "current_deviation",
    ]
    readings = read_table(spark, folder, "readings").select(
        SEQ, SERIES, TIME, CYCLE, CURRENT
    )
    run = run_stages(
        readings, stages, own_stages={"undervoltage": _UndervoltageDetector}
    )
    model_score = F.col("current_deviation_score").alias("model_score")
    return run.readings.select(
        SEQ, SERIES, "spike_flag", "ewma", "drift_flag", model_score
    )


def configured_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and drift across the fleet using manually maintained per-motor settings."""
    detected = detect_per_motor(
        plant_signal(spark, folder),
        read_table(spark, folder, "motor_settings"),
        DEFAULTS,
    )
    return detected.rows.select(
        SEQ, SERIES, "inrush_mask", "z", "spike_flag", "ewma", "cusum_pos", "drift_flag"
    )


def single_signal_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Assign segments and detect spikes and drift, treating the whole table as one signal with no series key."""
    signal = Ordered.of(
        as_single_series(
            read_table(spark, folder, "readings").select(SEQ, TIME, CYCLE, CURRENT)
        )
    )
    detected = prepare_and_flag(signal, PLANT)
    return detected.rows.select(
        SEQ, SEGMENT, "shutdown_break", "z", "spike_flag", "ewma", "drift_flag"
    )


def detection_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Run spike and shape detection with segments as cycles, for motors whose counters wrap around or reset."""
    settings = replace(PLANT, cycle_column=SEGMENT)
    signal = plant_signal(spark, folder)
    progress = CycleProgress(SEGMENT)
    detected = signal.by_length(
        lambda subset: spikes.detect_spikes(
            prepare_readings(subset, settings), settings
        )
    )
    detected = detected.select(CYCLE, SEGMENT, CURRENT, "inrush_mask", "spike_flag")
    detected = detected.drop(progress.began, progress.baseline).stored("spikes")
    segments = detected.rows.groupBy(SERIES, SEGMENT, CYCLE).agg(
        F.count("*").alias("n_readings"),
        F.count_if("inrush_mask").alias("n_inrush"),
        F.count_if("spike_flag").alias("n_spikes"),
    )
    shapes = shape.detect_shape(detected, settings).select(
        SERIES, SEGMENT, "shape_corr", "shape_severity"
    )
    return segments.join(shapes, [SERIES, SEGMENT], "left")


def detector_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate upper percentiles of the spike and drift statistics per motor, for threshold tuning."""
    detected = flag_readings(plant_signal(spark, folder), PLANT).rows
    values = detected.unpivot(
        SERIES, ["z", "pct_over_baseline", "cusum_pos"], "measure", "value"
    )
    estimates = estimate_percentiles(
        values.dropna(subset="value").groupBy(SERIES, "measure"), "value", (50, 95, 99)
    )
    return estimates.select(SERIES, "measure", "p", "n_values", "estimate")


def spike_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count spikes per motor over a grid of z-score thresholds and durations."""
    return spikes.sweep_spike_limits(
        plant_signal(spark, folder), (1, 1.5, 2, 2.5, 3, 4, 5), (1, 2, 3), PLANT
    )


def drift_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count drift flags per motor over a grid of smoothing factors and thresholds."""
    return drift.sweep_drift_limits(
        plant_signal(spark, folder), (0.001, 0.01, 0.1, 0.3), (2.5, 5, 10), PLANT
    )
