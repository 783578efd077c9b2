"""Queries for event logs, episodes and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.operators import alerts, events
from cyclewatch.plans.run import flag_readings, prepare_and_flag
from cyclewatch.queries.plant import PLANT, distance_run, forest_run, plant_signal
from cyclewatch.schema import MACHINE
from cyclewatch.sources.tables import read_table


def reading_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one event for each medium gap, shutdown, spike and drift reading."""
    return events.reading_events(
        prepare_and_flag(plant_signal(spark, folder, MACHINE), PLANT).frame, PLANT
    )


def cycle_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one event per cycle flagged by the shape detector or distance model, timestamped at the cycle start."""
    return distance_run(spark, folder).cycle_events


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full log of all six event types for plant operators, including Isolation Forest events."""
    return forest_run(spark, folder, MACHINE).events


def cycle_detector_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest severity, triggered detectors and scores for each cycle that has events."""
    run = distance_run(spark, folder)
    return events.summarize_cycle_events(run.events, run.shapes, run.summary, PLANT)


def overall_cycle_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest severity reported by line-side devices for each cycle."""
    return events.overall_cycle_severity(
        read_table(spark, folder, "detector_notices"), order="notice_id"
    )


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count deduplicated notices from line-side devices in total, by type and by severity."""
    notices = read_table(spark, folder, "detector_notices").select(
        "notice_id", "detector_name", "severity"
    )
    return events.event_counts(notices.distinct(), type_column="detector_name")


def logged_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events logged by a distance model run in total, by type and by severity."""
    return events.event_counts(distance_run(spark, folder).events)


def event_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive spike or drift readings into episodes and compute their durations."""
    return alerts.event_episodes(
        flag_readings(plant_signal(spark, folder), PLANT), PLANT
    )


def risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per interval in which a motor's smoothed risk is at or above the threshold."""
    return alerts.risk_alerts(distance_run(spark, folder).risk_signal, PLANT)


def alert_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-limit risk alerts to five per motor per hour, combining the excess into one aggregate alert."""
    return alerts.apply_alert_budget(risk_alerts(spark, folder), PLANT)


def alert_corroboration(spark: SparkSession, folder: str) -> DataFrame:
    """Match each risk alert to notices from the motor's line-side monitors within one minute of the alert."""
    return alerts.corroborate_alerts(
        risk_alerts(spark, folder), read_table(spark, folder, "detector_notices")
    )
