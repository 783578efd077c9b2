"""Combine detector results into a risk score per reading and a verdict per cycle.

Every detector is optional. One with missing results contributes no risk and no vote.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import null_to_false
from cyclewatch.functions.severity import (
    CRITICAL,
    INFO,
    WARN,
    severity_weight,
    worst_severity,
)
from cyclewatch.operators.cycles import cycle_keys
from cyclewatch.ordering import POSITION, Ordered, series_operator
from cyclewatch.ordering.ordered import BLOCK, BLOCKS, TrailingWindow
from cyclewatch.schema import SEGMENT, SEQ, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import store

SUMMARY_COLUMNS = (
    "worst_model_score",
    "mean_model_score",
    "std_model_score",
    "frac_anomalous_segments",
    "model_severity",
)
VOTE_COLUMNS = ("shape_severity", "spike_any", "drift_any_raw", "fused_severity")


def summarize_cycles(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate segment `score` and `severity` into `n_segments` and `SUMMARY_COLUMNS` per cycle."""
    return (
        scores.where(F.col(settings.cycle_column).isNotNull())
        .groupBy(*cycle_keys(settings))
        .agg(
            F.count("*").alias("n_segments"),
            F.min("score").alias("worst_model_score"),
            F.avg("score").alias("mean_model_score"),
            F.stddev_samp("score").alias("std_model_score"),
            (F.count("severity") / F.count("*")).alias("frac_anomalous_segments"),
            worst_severity(F.col("severity")).alias("model_severity"),
        )
    )


def _risk_score(columns: Collection[str], settings: Settings) -> Column:
    """Return the weighted sum of the detector results in `columns`. With `spike_override`, a spike scores 1."""
    weights = settings.risk.weights
    weighted_terms = {
        "spike_flag": weights.spike * null_to_false(F.col("spike_flag")).cast("double"),
        "drift_flag": weights.drift * null_to_false(F.col("drift_flag")).cast("double"),
        "dropout_flag": weights.dropout
        * null_to_false(F.col("dropout_flag")).cast("double"),
        "shape_sev": weights.shape * severity_weight(F.col("shape_sev")),
        "model_weight": weights.model * F.col("model_weight"),
    }
    risk = sum(
        (term for source, term in weighted_terms.items() if source in columns),
        F.lit(0.0),
    )
    if settings.risk.spike_override and "spike_flag" in columns:
        return F.when(F.col("spike_flag"), 1.0).otherwise(risk)
    return risk


def aggregate_segment_flags(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate flagged readings by segment: the first `seq` and timestamp, each flag, and its count.

    This smaller DataFrame can replace the readings when computing verdicts, cycle events and risk.
    """
    return readings.groupBy(*dict.fromkeys([SEGMENT, *cycle_keys(settings)])).agg(
        F.min(SEQ).alias(SEQ),
        F.min_by(TIME, SEQ).alias(TIME),
        *(
            F.bool_or(f"{detector}_flag").alias(f"{detector}_flag")
            for detector in ("spike", "drift")
        ),
        *(
            F.count_if(f"{detector}_flag").alias(f"n_{detector}_rows")
            for detector in ("spike", "drift")
        ),
        *(
            [F.sequence(F.min(BLOCK), F.max(BLOCK)).alias(BLOCKS)]
            if BLOCK in readings.columns
            else []
        ),
    )


@series_operator
def fuse_risk(
    signal: Ordered,
    shapes: DataFrame | None = None,
    scores: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    segments: DataFrame | None = None,
) -> Ordered:
    """Add `risk` and its moving average `risk_smoothed` to flagged readings.

    `shapes` (scored cycles) adds `shape_sev`. `scores` (scored segments) adds `model_score` and
    `model_weight`. The two are merged per segment, so the readings are joined only once. Passing `segments`,
    e.g. from `aggregate_segment_flags`, avoids the extra passes that find each segment's cycle and blocks.
    """
    lookup, join_keys = None, cycle_keys(settings)
    if shapes is not None:
        lookup = shapes.select(
            *join_keys, F.col("shape_severity").alias("shape_sev")
        ).dropna(subset=["shape_sev"])
    if scores is not None:
        weight = severity_weight(F.col("severity")).alias("model_weight")
        segment_scores = scores.select(
            SERIES, SEGMENT, F.col("score").alias("model_score"), weight
        )
        if lookup is not None:
            key_columns = list(dict.fromkeys([SEGMENT, *join_keys]))
            segment_cycles = (
                signal.rows.select(*key_columns).distinct()
                if segments is None
                else segments.select(*key_columns)
            )
            segment_shapes = segment_cycles.join(lookup, join_keys).select(
                SERIES, SEGMENT, "shape_sev"
            )
            segment_scores = store(
                segment_shapes.join(segment_scores, [SERIES, SEGMENT], "full"),
                "segment-grades",
            )
        lookup = segment_scores
        join_keys = [SERIES, SEGMENT]
    if lookup is not None:
        signal = signal.attach(lookup, join_keys, segments)
    if scores is not None:
        signal = signal.with_columns(
            {"model_weight": F.coalesce("model_weight", F.lit(0.0))}
        )
    window_size = settings.samples(settings.risk.smoothing_sec)

    def smooth_risk(rows: DataFrame, trailing: TrailingWindow) -> DataFrame:
        has_min_periods = F.least(F.col(POSITION) + 1, F.lit(window_size)) >= max(
            2, window_size // 2
        )
        return rows.withColumn(
            "risk_smoothed",
            F.when(has_min_periods, F.avg("risk").over(trailing(window_size))),
        )

    return (
        signal.numbered()
        .with_columns({"risk": _risk_score(signal.columns, settings)})
        .sliding(window_size - 1, smooth_risk)
    )


def count_strong_votes() -> Column:
    """Count how many of the model, shape and spike detectors flag a cycle. Warn and critical count equally."""
    votes = (
        F.col("model_severity").isNotNull(),
        F.col("shape_severity").isNotNull(),
        F.col("spike_any"),
    )
    return sum(vote.cast("int") for vote in votes)


def fused_verdict(supporting_vote: Column) -> Column:
    """Return critical for two or more strong votes, warn for one with a supporting drift vote, and info otherwise."""
    votes = count_strong_votes()
    return (
        F.when(votes >= 2, CRITICAL)
        .when((votes == 1) & supporting_vote, WARN)
        .otherwise(INFO)
    )


def fuse_verdicts(
    readings: DataFrame,
    shapes: DataFrame | None,
    summary: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add `VOTE_COLUMNS` to the cycle summary: the shape, spike and drift results, and the fused verdict."""
    keys = cycle_keys(settings)
    sources = {"spike_any": "spike_flag", "drift_any_raw": "drift_flag"}
    flags = {
        name: F.col(source) if source in readings.columns else F.lit(False)
        for name, source in sources.items()
    }
    flagged_cycles = (
        readings.where(flags["spike_any"] | flags["drift_any_raw"])
        .groupBy(*keys)
        .agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items()))
    )

    null_severity = F.lit(None).cast("string")
    if "model_severity" not in summary.columns:
        summary = summary.withColumn("model_severity", null_severity)
    if shapes is None:
        summary = summary.withColumn("shape_severity", null_severity)
    else:
        summary = summary.join(
            shapes.select(*keys, "shape_severity").dropna(), keys, "left"
        )
    with_votes = summary.join(flagged_cycles, keys, "left").fillna(
        False, subset=list(sources)
    )
    return with_votes.withColumn(
        "fused_severity", fused_verdict(F.col("drift_any_raw"))
    )


def recompute_verdicts_with_tuned_drift(
    verdicts: DataFrame, tuned_drift: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `tuned_severity`, the verdict with tuned drift as the supporting vote, and whether it `changed`."""
    keys = cycle_keys(settings)
    joined = verdicts.join(
        tuned_drift.select(*keys, "drift_any_tuned"), keys, "left"
    ).fillna({"drift_any_tuned": False})
    recomputed = joined.withColumns(
        {
            "strong_votes": count_strong_votes(),
            "tuned_severity": fused_verdict(F.col("drift_any_tuned")),
        }
    )
    return recomputed.withColumn(
        "changed", F.col("tuned_severity") != F.col("fused_severity")
    )
