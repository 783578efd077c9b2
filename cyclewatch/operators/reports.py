"""Rankings and summary aggregations for reporting a run's results."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import three_decimals
from cyclewatch.functions.severity import CRITICAL, INFO, WARN
from cyclewatch.ordering import GroupSizes, describe
from cyclewatch.schema import CURRENT, MACHINE, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings

# Note template for each reported cycle; the placeholder is its worst model score.
REPORT_NOTE = "Critical anomaly detected (worst score=%s)"

QUARTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75}


def _with_note(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn(
        "notes",
        F.format_string(REPORT_NOTE, three_decimals(F.col("worst_model_score"))),
    )


def anomaly_report(verdicts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each motor's `report_size` lowest-scoring critical cycles, with `report_rank` and `notes`."""
    rank_window = Window.partitionBy(SERIES).orderBy(
        "worst_model_score", settings.cycle_column
    )
    critical = verdicts.where(F.col("fused_severity") == CRITICAL)
    ranked = critical.withColumn("report_rank", F.row_number().over(rank_window))
    return _with_note(ranked.where(F.col("report_rank") <= settings.report_size))


def fleet_report(verdicts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Like `anomaly_report`, but rank cycles across all motors."""
    sort_keys = ["worst_model_score", SERIES, settings.cycle_column]
    top_anomalies = (
        verdicts.where(F.col("fused_severity") == CRITICAL)
        .orderBy(*sort_keys)
        .limit(settings.report_size)
    )
    rank = F.row_number().over(Window.partitionBy("fused_severity").orderBy(*sort_keys))
    return _with_note(top_anomalies.withColumn("report_rank", rank))


def _count_severity(column: str, severity: str) -> Column:
    return F.count_if(F.col(column) == severity)


def closing_counts(
    flags: DataFrame, shapes: DataFrame, features: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count each motor's flagged readings, flagged shapes, segments, and cycles by model and fused severity.

    `flags` is the output of `aggregate_segment_flags`.
    """
    count_dfs = [
        flags.groupBy(SERIES).agg(
            *(F.sum(name).alias(name) for name in ("n_spike_rows", "n_drift_rows"))
        ),
        shapes.groupBy(SERIES).agg(F.count("shape_severity").alias("n_shape_flagged")),
        features.groupBy(SERIES).agg(F.count("*").alias("n_segments")),
        verdicts.groupBy(SERIES).agg(
            F.count("*").alias("n_cycles"),
            *(
                _count_severity("model_severity", severity).alias(f"n_model_{severity}")
                for severity in (WARN, CRITICAL)
            ),
            *(
                _count_severity("fused_severity", severity).alias(f"n_{severity}")
                for severity in (INFO, WARN, CRITICAL)
            ),
        ),
    ]
    return functools.reduce(
        lambda left, right: left.join(right, SERIES, "left"), count_dfs
    ).fillna(0)


def score_profile(
    graded: DataFrame,
    score_col: str,
    severity_col: str,
    size_bound: GroupSizes | None = None,
) -> DataFrame:
    """Summarize each motor's graded shapes or segments: score statistics, thresholds and counts by severity."""
    severity_summary = graded.groupBy(SERIES).agg(
        F.max("crit_thr").alias("crit_thr"),
        F.max("warn_thr").alias("warn_thr"),
        _count_severity(severity_col, CRITICAL).alias("n_critical"),
        _count_severity(severity_col, WARN).alias("n_warn"),
        F.count_if(F.col(severity_col).isNull()).alias("n_normal"),
    )
    return describe(graded, [SERIES], score_col, QUARTILES, size_bound).join(
        severity_summary, SERIES
    )


def measure_profile(
    readings: DataFrame, measures: Sequence[str], size_bound: GroupSizes | None = None
) -> DataFrame:
    """Compute exact summary statistics for the given columns, with one row per motor and `measure`."""
    unpivoted = readings.unpivot(SERIES, list(measures), "measure", "value")
    return describe(unpivoted, [SERIES, "measure"], "value", QUARTILES, size_bound)


def machine_anomaly_rates(readings: DataFrame) -> DataFrame:
    """Aggregate spike and drift flags by the machine that was feeding the motor at the time."""
    return readings.groupBy(F.col(MACHINE).alias("machine_id")).agg(
        F.count_distinct(SERIES).alias("n_series"),
        F.count("*").alias("n_readings"),
        F.count_if("spike_flag").alias("n_spikes"),
        F.count_if("drift_flag").alias("n_drifts"),
        (F.count_if(F.col("spike_flag") | F.col("drift_flag")) / F.count("*")).alias(
            "anomaly_rate"
        ),
    )


def daily_health(risk: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate load, flags and risk per motor and day. Late-arriving readings count toward their event date."""
    return risk.groupBy(SERIES, F.col(TIME).cast("date").alias("date")).agg(
        F.count("*").alias("n_readings"),
        F.count_distinct(settings.cycle_column).alias("n_cycles"),
        F.count_if("spike_flag").alias("n_spikes"),
        F.count_if("drift_flag").alias("n_drifts"),
        F.avg(CURRENT).alias("mean_current"),
        F.max(CURRENT).alias("max_current"),
        F.avg("risk").alias("mean_risk"),
        F.max("risk_smoothed").alias("peak_risk"),
    )
