"""Queries that replay stored tables through the streaming jobs in arrival order and return each job's output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.queries.plant import (
    FOREST_COLUMN_NAMES,
    PLANT,
    fit_forest_on_history,
    is_history,
    plant_features,
)
from cyclewatch.schema import CURRENT, CYCLE, MACHINE, SEGMENT, SEQ, SERIES, TIME
from cyclewatch.sources.tables import read_table
from cyclewatch.streaming import aggregates, detection, late, segments, verdicts
from cyclewatch.streaming.backfill import backfill
from cyclewatch.streaming.sinks import LiveJob
from cyclewatch.workspace import new_folder

_JobFactory = Callable[[DataFrame, str], LiveJob]


def _backfill_readings(
    spark: SparkSession, folder: str, make_job: _JobFactory, *extra_columns: str
) -> DataFrame:
    readings = read_table(spark, folder, "readings").select(
        SEQ, SERIES, TIME, *extra_columns, CYCLE, CURRENT
    )
    return backfill(
        readings, "readings", SEQ, make_job, new_folder(spark, "live")
    ).read()


def _backfill_notices(
    spark: SparkSession, folder: str, make_job: _JobFactory
) -> DataFrame:
    notices = read_table(spark, folder, "detector_notices").drop("details")
    return backfill(
        notices, "detector_notices", "notice_id", make_job, new_folder(spark, "live")
    ).read()


def stream_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag spikes as readings arrive, preserving window and baseline state across micro-batches and restarts."""
    return _backfill_readings(
        spark, folder, partial(detection.spike_job, settings=PLANT)
    )


def stream_drift_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Track each motor's baseline and flag drift as readings arrive."""
    return _backfill_readings(
        spark, folder, partial(detection.drift_job, settings=PLANT)
    )


def stream_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and drift in a feed with late and duplicate readings, correcting results as late data arrives."""
    feed = read_table(spark, folder, "reading_feed")
    make_job = partial(late.late_readings_job, settings=PLANT)
    return backfill(
        feed, "reading_feed", late.ARRIVAL, make_job, new_folder(spark, "live")
    ).read()


def stream_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append gap, shutdown, spike and drift events to the log as readings arrive."""
    return _backfill_readings(
        spark, folder, partial(detection.event_job, settings=PLANT), MACHINE
    )


def stream_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert as soon as a motor's smoothed risk, based on spikes and drift, reaches the threshold."""
    return _backfill_readings(
        spark, folder, partial(detection.alert_job, settings=PLANT)
    )


def stream_anomaly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running totals of processed and flagged readings per motor."""
    return _backfill_readings(
        spark, folder, partial(detection.totals_job, settings=PLANT)
    ).drop("n_out_of_order")


def stream_segment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each segment's features as soon as the segment ends."""
    return _backfill_readings(
        spark, folder, partial(segments.feature_job, settings=PLANT)
    ).drop("start_time")


def stream_shape_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the shape of each completed segment against its motor's rolling template."""
    return _backfill_readings(
        spark, folder, partial(segments.shape_job, settings=PLANT)
    )


def stream_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score segments as they complete, using saved Isolation Forests trained on each motor's history."""
    model = fit_forest_on_history(*plant_features(spark, folder))
    make_job = partial(segments.scoring_job, model=model, only=~is_history())
    scores = _backfill_readings(spark, folder, make_job).select(
        SERIES, SEGMENT, CYCLE, "score", "severity"
    )
    return scores.withColumnsRenamed(FOREST_COLUMN_NAMES)


def stream_verdicts_with_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Emit per-cycle verdicts from all four detectors, refitting forests and thresholds as segments complete."""
    return _backfill_readings(
        spark, folder, partial(verdicts.verdict_job, settings=PLANT)
    )


def stream_cycle_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Update per-cycle statistics incrementally, regardless of how late readings arrive."""
    return _backfill_readings(
        spark, folder, partial(aggregates.cycle_stats_job, settings=PLANT)
    )


def stream_cycle_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each cycle's highest severity, handling late and duplicate notices."""
    return _backfill_notices(spark, folder, aggregates.cycle_severity_job)


def stream_alert_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Track each motor's hourly alert budget as notices arrive, flagging hours that need an aggregate alert."""
    return _backfill_notices(
        spark, folder, partial(aggregates.alert_budget_job, settings=PLANT)
    )
