"""Severity levels, in ascending order: any unknown value < info < warn < critical."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFO, WARN, CRITICAL = "info", "warn", "critical"


def severity_rank(severity: Column) -> Column:
    return (
        F.when(severity == CRITICAL, 2)
        .when(severity == WARN, 1)
        .when(severity == INFO, 0)
        .otherwise(-1)
    )


def worst_severity(severity: Column) -> Column:
    """Aggregate a group to its highest known severity, or null if it has none."""
    max_rank = F.max(severity_rank(severity))
    return (
        F.when(max_rank == 2, CRITICAL)
        .when(max_rank == 1, WARN)
        .when(max_rank == 0, INFO)
    )


def severity_weight(severity: Column) -> Column:
    """Return the multiplier applied to a detector's risk weight for the given severity."""
    return F.when(severity == CRITICAL, 1.0).when(severity == WARN, 0.5).otherwise(0.0)


def score_to_severity(
    score: Column, warn_threshold: Column, critical_threshold: Column
) -> Column:
    """Map a score to a severity, where lower scores are worse. Healthy or missing scores map to null."""
    return F.when(score <= critical_threshold, CRITICAL).when(
        score <= warn_threshold, WARN
    )
