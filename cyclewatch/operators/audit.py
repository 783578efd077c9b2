"""Data quality audits of the raw signal: actual sampling intervals, outages, and readings dropped in preparation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import is_finite
from cyclewatch.operators.prepare import counter_column, with_gaps
from cyclewatch.ordering import Ordered, describe, series_operator
from cyclewatch.schema import CURRENT, SEGMENT, SEQ, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import store

# Gap percentiles to report, and the thresholds in seconds above which gaps are counted.
GAP_PERCENTS = (50, 75, 90, 95, 99)
GAP_LIMITS_SEC = (5, 30, 60, 300, 600, 1800, 3600)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def _get_gaps(signal: Ordered) -> DataFrame:
    return (signal if "dt_diff" in signal.columns else with_gaps(signal)).rows


def _describe_gaps(signal: Ordered, *extra_aggs: Column) -> DataFrame:
    quantiles = {f"p{percentile}": percentile / 100 for percentile in GAP_PERCENTS}
    gap_stats = describe(
        _get_gaps(signal), [SERIES], "dt_diff", quantiles, signal.sizes, extra_aggs
    )
    return gap_stats.withColumnRenamed("n_values", "n_gaps")


def _exceedance_counts(settings: Settings) -> Column:
    counts = [
        F.struct(
            F.lit(threshold).alias("threshold_sec"),
            F.count_if(F.col("dt_diff") > threshold).alias("n_gaps"),
        )
        for threshold in dict.fromkeys(
            [*GAP_LIMITS_SEC, settings.shutdown_threshold_sec]
        )
    ]
    return F.array(*counts).alias("counts")


def _reading_counts() -> dict[str, Column]:
    is_valid = is_finite(F.col(CURRENT))
    counts = {
        "n_readings": F.count("*"),
        "n_zero": F.count_if(F.col(CURRENT) == 0),
        "n_missing": F.count_if(~is_valid),
        "n_kept": F.count_if(is_valid),
        "n_null_time": F.count_if(F.col(TIME).isNull()),
    }
    return {name: count.alias(name) for name, count in counts.items()}


@series_operator
def gap_summary(signal: Ordered) -> DataFrame:
    """Compute exact gap statistics per series, including readings whose current is missing."""
    return _describe_gaps(signal)


@series_operator
def gap_exceedance(signal: Ordered, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each series' gaps strictly above each of `GAP_LIMITS_SEC` and the shutdown threshold."""
    return (
        _get_gaps(signal)
        .groupBy(SERIES)
        .agg(_exceedance_counts(settings))
        .select(SERIES, F.inline("counts"))
    )


@series_operator
def audit_tables(
    signal: Ordered, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Profile the raw readings, counting gaps and zero and missing currents in one pass."""
    counts = _reading_counts()
    profile = store(
        _describe_gaps(signal, _exceedance_counts(settings), *counts.values()), "audit"
    )
    return {
        "gap_summary": profile.drop("counts", *counts),
        "gap_exceedance": profile.select(SERIES, F.inline("counts")),
        "reading_audit": profile.select(SERIES, *counts),
        "missing_readings": find_missing_readings(signal.rows),
    }


def estimate_percentiles(
    grouped: GroupedData, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `n_values` and an `estimate` from a mergeable sketch, per group and percentile `p`."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    aggregated = grouped.agg(
        F.count(column).alias("n_values"), estimates.alias("estimates")
    )
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("p"), F.col("estimates").alias("estimate")
    )
    return aggregated.select("*", F.inline(pairs)).drop("estimates")


@series_operator
def estimate_gap_percentiles(signal: Ordered) -> DataFrame:
    """Estimate gap percentiles in one pass, per series and for the whole fleet (rows with a null series)."""
    gaps = _get_gaps(signal).where(F.col("dt_diff").isNotNull())
    estimates = estimate_percentiles(gaps.rollup(SERIES), "dt_diff", GAP_PERCENTS)
    return estimates.where("n_values > 0").selectExpr(
        SERIES, "p", "n_values AS n_gaps", "estimate AS gap_sec"
    )


def reading_audit(readings: DataFrame) -> DataFrame:
    """Count each series' total, zero-current, missing, valid and null-timestamp readings."""
    return readings.groupBy(SERIES).agg(*_reading_counts().values())


def find_missing_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that preparation drops, with their timestamps and the `reason`: null, nan or infinite."""
    current = F.col(CURRENT)
    reason = (
        F.when(current.isNull(), "null")
        .when(F.isnan(current), "nan")
        .otherwise("infinite")
    )
    return readings.where(~is_finite(current)).select(
        SERIES, SEQ, TIME, reason.alias("reason")
    )


def fill_missing_series(counts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return counts for every series in `readings`, filling in zeros for those missing from `counts`."""
    return readings.select(SERIES).distinct().join(counts, SERIES, "left").fillna(0)


def count_segments(prepared: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the segments, distinct cycles, shutdowns and medium gaps of each prepared series."""
    counter_col = counter_column(settings)
    per_cycle = prepared.groupBy(SERIES, counter_col).agg(
        F.max(SEGMENT).alias("last_segment"),
        F.count_if("shutdown_break").alias("shutdowns"),
        F.count_if("medium_gap").alias("medium_gaps"),
    )
    return per_cycle.groupBy(SERIES).agg(
        F.max("last_segment").alias("n_segments"),
        F.count(counter_col).alias("n_cycles"),
        F.sum("shutdowns").alias("n_shutdowns"),
        F.sum("medium_gaps").alias("n_medium_gaps"),
    )
