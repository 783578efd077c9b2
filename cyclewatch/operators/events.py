"""Build and summarize the event log for machine operators."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import three_decimals
from cyclewatch.functions.severity import (
    CRITICAL,
    INFO,
    WARN,
    severity_rank,
    worst_severity,
)
from cyclewatch.operators.cycles import cycle_keys
from cyclewatch.schema import CYCLE, MACHINE, SEGMENT, SEQ, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings

# Maps each reading flag column to its event: (anomaly type, severity, fixed note).
READING_EVENTS = {
    "medium_gap": ("medium_gap_30s_5m", INFO, ""),
    "shutdown_break": ("shutdown_break", INFO, "baseline reset"),
    "spike_flag": ("spike", CRITICAL, "z>5 & >20% over baseline; inrush masked"),
    "drift_flag": ("drift", WARN, "EWMA/CUSUM"),
}

# Maps each cycle severity column to its event: (anomaly type, note prefix, score column appended to the note).
CYCLE_EVENTS = {
    "shape_severity": ("shape_deviation", "corr=", "shape_corr"),
    "model_severity": ("iforest", "worst_score=", "worst_model_score"),
}


def _to_event_log(events: DataFrame, settings: Settings) -> DataFrame:
    def column_or_null(column: str, data_type: str) -> Column:
        return (F.col(column) if column in events.columns else F.lit(None)).cast(
            data_type
        )

    return events.select(
        SERIES,
        SEQ,
        TIME,
        F.col(TIME).cast("date").alias("date"),
        column_or_null(MACHINE, "string").alias("machine_id"),
        settings.cycle_column,
        column_or_null(SEGMENT, "long").alias("segment_id"),
        "anomaly_type",
        "severity",
        F.lit(None).cast("double").alias("persistence_sec"),
        "notes",
        F.col("severity").alias("log_level"),
    )


def reading_events(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Emit one event for each flag set on a reading, in a single pass. Also supports streaming DataFrames."""
    flags = {
        name: F.col(name) if name in readings.columns else F.lit(False)
        for name in READING_EVENTS
    }
    event_structs = [
        F.struct(
            flags[name].alias("raised"),
            F.lit(anomaly_type).alias("anomaly_type"),
            F.lit(severity).alias("severity"),
            F.lit(notes).alias("notes"),
        )
        for name, (anomaly_type, severity, notes) in READING_EVENTS.items()
    ]
    flagged = readings.where(functools.reduce(operator.or_, flags.values()))
    events = flagged.drop("anomaly_type", "severity", "notes").select(
        "*", F.inline(F.array(*event_structs))
    )
    return _to_event_log(events.where("raised"), settings)


def cycle_events(
    readings: DataFrame, *scored_dfs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit one event per flagged cycle in each of `scored_dfs`, timestamped at the cycle's first reading.

    Each scored DataFrame is the output of `detect_shape` or `summarize_cycles`.
    """
    keys = cycle_keys(settings)
    event_dfs = [
        df.where(F.col(severity_col).isNotNull()).select(
            *keys,
            F.lit(anomaly_type).alias("anomaly_type"),
            F.col(severity_col).alias("severity"),
            F.concat(F.lit(note_prefix), three_decimals(F.col(score_col))).alias(
                "notes"
            ),
        )
        for df in scored_dfs
        for severity_col, (anomaly_type, note_prefix, score_col) in CYCLE_EVENTS.items()
        if {severity_col, score_col} <= set(df.columns)
    ]
    if not event_dfs:
        raise ValueError("Cycle events need graded shapes or a cycle summary.")
    cycle_starts = readings.groupBy(*keys).agg(
        F.min(SEQ).alias(SEQ), F.min_by(TIME, SEQ).alias(TIME)
    )
    return _to_event_log(
        functools.reduce(DataFrame.unionByName, event_dfs).join(cycle_starts, keys),
        settings,
    )


def event_log(
    readings: DataFrame,
    shapes: DataFrame | None = None,
    summary: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the union of reading and cycle events, skipping detectors whose results are missing."""
    events = reading_events(readings, settings)
    if scored_dfs := [df for df in (shapes, summary) if df is not None]:
        return events.unionByName(
            cycle_events(readings, *scored_dfs, settings=settings)
        )
    return events


def severity_sort_key(severity: str, order: str) -> Column:
    """Return a sort key that puts the most severe event first, breaking ties by `order`."""
    return F.struct(-severity_rank(F.col(severity)), order)


def overall_cycle_severity(
    events: DataFrame, order: str = SEQ, cycle_column: str = CYCLE
) -> DataFrame:
    """Return each cycle's highest event severity as `overall_severity`. Unknown severities rank below info."""
    keys = [SERIES, cycle_column]
    max_severity = F.min_by("severity", severity_sort_key("severity", order))
    return (
        events.dropna(subset=keys)
        .groupBy(*keys)
        .agg(max_severity.alias("overall_severity"))
    )


def event_counts(events: DataFrame, type_column: str = "anomaly_type") -> DataFrame:
    """Count events along three `dimension`s: in `total`, by `type` and by `severity`."""
    base_counts = events.groupBy(type_column, "severity").count()
    dimensions = F.array(
        F.struct(
            F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value")
        ),
        F.struct(F.lit("type").alias("dimension"), F.col(type_column).alias("value")),
        F.struct(
            F.lit("severity").alias("dimension"), F.col("severity").alias("value")
        ),
    )
    zero_total = events.sparkSession.sql(
        "SELECT 'total' AS dimension, string(NULL) AS value, 0L AS count"
    )
    dimension_counts = base_counts.select(F.inline(dimensions), "count").unionByName(
        zero_total
    )
    return dimension_counts.groupBy("dimension", "value").agg(
        F.sum("count").alias("n_events")
    )


def summarize_cycle_events(
    events: DataFrame,
    shapes: DataFrame,
    summary: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the event count, highest severity, anomaly types and scores of each cycle that has events."""
    keys = cycle_keys(settings)
    event_summary = (
        events.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_events"),
            worst_severity(F.col("severity")).alias("overall_severity"),
            F.array_join(F.sort_array(F.collect_set("anomaly_type")), ",").alias(
                "detectors_triggered"
            ),
        )
    )
    with_model_score = event_summary.join(
        summary.select(*keys, "worst_model_score"), keys, "left"
    )
    return with_model_score.join(shapes.select(*keys, "shape_corr"), keys, "left")
