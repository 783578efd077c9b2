"""Streaming spike and drift detection for in-order readings. See `tracking` for how state is restored."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.operators.events import READING_EVENTS, reading_events
from cyclewatch.operators.prepare import counter_column
from cyclewatch.ordering import Ordered
from cyclewatch.schema import MACHINE, SEGMENT, SEQ, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.streaming.sinks import (
    AppendTable,
    BatchStateTable,
    LiveJob,
    live_job,
    per_batch_job,
    snapshot_job,
)
from cyclewatch.streaming.tracking import Tracker

SPIKE_COLUMNS = ("inrush_mask", "z", "cycle_baseline", "spike_flag")
DRIFT_COLUMNS = ("ewma", "cusum_pos", "drift_flag")


def _tracking_job(
    readings: DataFrame,
    folder: str,
    columns: Sequence[str],
    settings: Settings,
    transform: Callable[[DataFrame], DataFrame],
) -> LiveJob:
    tracker = Tracker(readings, folder, columns, settings)
    return per_batch_job(
        readings,
        folder,
        lambda batch, batch_id: transform(tracker.advance(batch, batch_id)),
    )


def _detection_job(
    readings: DataFrame, folder: str, columns: Sequence[str], settings: Settings
) -> LiveJob:
    table = AppendTable(readings.sparkSession, f"{folder}/table")
    tracker = Tracker(readings, folder, columns, settings, table)
    return live_job(
        readings, folder, tracker.advance, lambda: tracker.results(table.read())
    )


def spike_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Append every finite reading with its spike statistics and flag."""
    return _detection_job(readings, folder, SPIKE_COLUMNS, settings)


def drift_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Append every finite reading with its EWMA baseline, excess (`cusum_pos`) and drift flag."""
    return _detection_job(readings, folder, DRIFT_COLUMNS, settings)


def event_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Append gap, shutdown, spike and drift events, using the schema of the batch event log."""
    machine_columns = [MACHINE] if MACHINE in readings.columns else []
    columns = [
        TIME,
        *machine_columns,
        counter_column(settings),
        SEGMENT,
        *READING_EVENTS,
    ]
    return _tracking_job(
        readings,
        folder,
        columns,
        settings,
        lambda flagged: reading_events(flagged, settings),
    )


def alert_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Append the readings at which smoothed risk, based only on spikes and drift, rises to the threshold."""

    def filter_alert_starts(scored: DataFrame) -> DataFrame:
        return scored.where("alert_starts").drop("alert_starts")

    columns = [TIME, counter_column(settings), "risk_smoothed", "alert_starts"]
    return _tracking_job(readings, folder, columns, settings, filter_alert_starts)


def totals_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain per-motor counts of readings, spikes, drifts, anomalies (either flag) and out-of-order readings."""
    tracker = Tracker(readings, folder, ["spike_flag", "drift_flag"], settings)
    totals, max_seq = (
        BatchStateTable(readings.sparkSession, f"{folder}/{name}")
        for name in ("totals", "highest_seq")
    )

    def update_totals(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_seqs = batch.select(SERIES, F.col(SEQ).alias("highest"))
        previous_max = max_seq.received_by(batch_id, batch_seqs.schema)
        max_seq.hand_on(
            previous_max.union(batch_seqs)
            .groupBy(SERIES)
            .agg(F.max("highest").alias("highest")),
            batch_id,
        )
        per_motor = (
            Ordered.of(batch).attach(previous_max, [SERIES]).rows.groupBy(SERIES)
        )
        reading_counts = per_motor.agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col(SEQ) <= F.col("highest")).alias("n_out_of_order"),
        )
        per_motor = tracker.advance(batch, batch_id).groupBy(SERIES)
        anomaly_counts = per_motor.agg(
            F.count_if("spike_flag").alias("n_spikes"),
            F.count_if("drift_flag").alias("n_drifts"),
            F.count_if(F.col("spike_flag") | F.col("drift_flag")).alias(
                "total_anomalies"
            ),
        )
        return totals.add(
            reading_counts.join(anomaly_counts, SERIES, "left").fillna(0),
            [SERIES],
            batch_id,
        )

    return snapshot_job(readings, folder, update_totals)
