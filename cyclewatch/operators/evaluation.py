"""Detector evaluation: pairwise agreement and accuracy against technicians' inspection findings."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.severity import CRITICAL, WARN
from cyclewatch.operators.cycles import cycle_keys
from cyclewatch.schema import CYCLE, SERIES
from cyclewatch.settings import DEFAULTS, Settings


def _detector_flags() -> dict[str, Column]:
    return {
        "spike": F.col("spike_any"),
        "drift": F.col("drift_any_raw"),
        "shape": F.col("shape_severity").isNotNull(),
        "model": F.col("model_severity").isNotNull(),
    }


def _contingency_counts(
    a: Column, b: Column, names: tuple[str, str, str, str]
) -> list[Column]:
    """Return aggregates that count the rows matching both conditions, only `a`, only `b`, and neither."""
    return [
        F.count_if(condition).alias(name)
        for condition, name in zip((a & b, a & ~b, ~a & b, ~a & ~b), names)
    ]


def detector_agreement(verdicts: DataFrame) -> DataFrame:
    """Count the cycles flagged by both, one or neither of each detector pair per motor, and add the Jaccard index."""
    flags = _detector_flags()
    pairs = [
        F.struct(
            F.lit(a).alias("detector_a"),
            F.lit(b).alias("detector_b"),
            *_contingency_counts(
                flags[a], flags[b], ("n_both", "n_only_a", "n_only_b", "n_neither")
            ),
        )
        for a, b in itertools.combinations(sorted(flags), 2)
    ]
    counts = (
        verdicts.groupBy(SERIES)
        .agg(F.array(*pairs).alias("pairs"))
        .select(SERIES, F.inline("pairs"))
    )
    return counts.withColumn(
        "jaccard", F.expr("try_divide(n_both, n_both + n_only_a + n_only_b)")
    )


def latest_findings(inspections: DataFrame) -> DataFrame:
    """Return each cycle's latest non-null finding, ordering by `inspected_at` (nulls first), then `inspection_id`."""
    latest = F.max(F.struct("inspected_at", "inspection_id", "faulty")).alias("latest")
    labeled = inspections.dropna(subset=[SERIES, CYCLE, "faulty"])
    return (
        labeled.groupBy(SERIES, CYCLE)
        .agg(latest)
        .select(SERIES, CYCLE, "latest.inspected_at", "latest.faulty")
    )


def evaluate_detectors(verdicts: DataFrame, inspections: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each detector and of the fused verdict."""
    flags = {
        **_detector_flags(),
        "fused_critical": F.col("fused_severity") == CRITICAL,
        "fused_any": F.col("fused_severity").isin(WARN, CRITICAL),
    }
    confusion_matrices = [
        F.struct(
            F.lit(name).alias("detector"),
            *_contingency_counts(flag, F.col("faulty"), ("tp", "fp", "fn", "tn")),
        )
        for name, flag in flags.items()
    ]
    inspected = verdicts.join(latest_findings(inspections), [SERIES, CYCLE])
    counts = inspected.agg(F.array(*confusion_matrices).alias("detectors")).select(
        F.inline("detectors")
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, tp + fn) AS recall_rate",
    )


def compare_verdict_groups(
    verdicts: DataFrame, diagnostics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate cycle diagnostics by motor and verdict, weighting all cycles equally."""
    return (
        verdicts.join(diagnostics, cycle_keys(settings))
        .groupBy(SERIES, "fused_severity")
        .agg(
            F.count("*").alias("n_cycles"),
            *(
                F.avg(name).alias(f"avg_{name}")
                for name in ("length", "mean", "std", "max")
            ),
            F.max("max").alias("peak_current"),
        )
    )
