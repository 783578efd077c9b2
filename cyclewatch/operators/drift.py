"""Drift detection: current rising above its smoothed baseline indicates gradual wear."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import null_to_false
from cyclewatch.operators.prepare import (
    filter_finite_readings,
    flag_gaps,
    increment_with_resume_state,
)
from cyclewatch.ordering import (
    POSITION,
    Ordered,
    helper_column,
    series_operator,
    with_quantiles,
)
from cyclewatch.ordering.recurrences import Count, DecayedSum, floored_sum, running_sums
from cyclewatch.schema import CURRENT, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import store


class DriftRule(NamedTuple):
    """Drift detector parameters. Each is a constant, or a column if it varies by motor."""

    ewma_alpha: float | Column
    cusum_k: float | Column
    cusum_h: float | Column
    reset_on_shutdown: bool | Column

    @classmethod
    def of(cls, settings: Settings) -> DriftRule:
        drift = settings.drift
        return cls(
            drift.ewma_alpha, drift.cusum_k, drift.cusum_h, drift.reset_on_shutdown
        )

    def is_reset(self) -> Column:
        return F.col("shutdown_break") & F.lit(self.reset_on_shutdown)

    def excess(self, baseline: Column) -> Column:
        """Return how far the current exceeds the baseline plus the slack `cusum_k`, or 0 on a shutdown reset."""
        return F.when(self.is_reset(), 0.0).otherwise(
            F.greatest(F.lit(0.0), F.col(CURRENT) - baseline - self.cusum_k)
        )

    def columns(self) -> dict[str, Column]:
        """Return the `resid`, `cusum_pos` and `drift_flag` expressions. Requires `ewma` and `shutdown_break`."""
        excess = self.excess(F.col("ewma"))
        return {
            "resid": F.col(CURRENT) - F.col("ewma"),
            "cusum_pos": excess,
            "drift_flag": excess > self.cusum_h,
        }


def with_shutdown_flags(signal: Ordered, settings: Settings) -> Ordered:
    """Return finite, numbered readings with `shutdown_break`, which defaults to false without a timestamp column."""
    signal = filter_finite_readings(signal)
    if "shutdown_break" in signal.columns:
        return signal.numbered()
    if TIME not in signal.columns:
        return signal.with_columns({"shutdown_break": F.lit(False)}).numbered()
    return flag_gaps(signal, settings)


def _with_ewma_baselines(
    signal: Ordered, alphas: Mapping[str, float | Column], **counts: Count
) -> Ordered:
    """Add one EWMA column per alpha, seeded with the first current of each series and never reset."""
    current = F.col(CURRENT)
    is_first = F.col(POSITION) == 0
    initial_value = F.when(
        is_first, increment_with_resume_state(signal, lambda state: state.ewma, current)
    )
    ewmas = {
        name: DecayedSum(initial_value.otherwise(current * alpha), 1.0 - F.lit(alpha))
        for name, alpha in alphas.items()
    }
    return running_sums(signal, counts | ewmas).with_columns(
        {name: initial_value.otherwise(F.col(name)) for name in alphas}
    )


def apply_drift_rule(
    signal: Ordered, rule: DriftRule, settings: Settings, **counts: Count
) -> Ordered:
    """Run `detect_drift` with parameters that may be columns. Running `counts` are computed in the same pass."""
    smoothed = _with_ewma_baselines(
        with_shutdown_flags(signal, settings), {"ewma": rule.ewma_alpha}, **counts
    )
    return smoothed.with_columns(rule.columns())


@series_operator
def detect_drift(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Add `ewma`, `resid`, `cusum_pos` and `drift_flag` to the finite readings.

    `cusum_pos` is the excess of a single reading and does not accumulate across readings. For
    the cumulative version, which also detects slow drift, see `detect_cumulative_drift`.
    """
    return apply_drift_rule(signal, DriftRule.of(settings), settings)


@series_operator
def detect_cumulative_drift(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Add `ewma`, `resid`, `cusum` and `drift_flag`, where `cusum` accumulates excess current.

    The sum is floored at 0, and resets to 0 on the first reading of a series and after a shutdown.
    """
    rule = DriftRule.of(settings)
    reset_group_col = helper_column("stretch")
    is_group_start = (F.col(POSITION) == 0) | rule.is_reset()
    reset_counts = {reset_group_col: Count(rule.is_reset().cast("long"))}
    smoothed = _with_ewma_baselines(
        with_shutdown_flags(signal, settings), {"ewma": rule.ewma_alpha}, **reset_counts
    )
    residuals = smoothed.with_columns({"resid": rule.columns()["resid"]})
    increment = F.when(is_group_start, 0.0).otherwise(F.col("resid") - rule.cusum_k)
    with_cusum = floored_sum(
        residuals.stored_if_cut("residuals"),
        "cusum",
        increment,
        within=[reset_group_col],
    )
    return with_cusum.with_columns({"drift_flag": F.col("cusum") > rule.cusum_h}).drop(
        reset_group_col
    )


@series_operator
def tune_drift(
    signal: Ordered, cycles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag only the `cycles` that are outliers for their motor in both baseline and excess.

    Raw drift flags fire at most start-ups. `drift_any_tuned` requires a cycle's `ewma_mean` and
    `cusum_max` to exceed `ewma_thr` and `cusum_thr`, their upper percentiles over all the motor's
    cycles. If the readings have only one of `ewma` and `cusum_pos`, only that metric is checked; with
    neither, no cycle is flagged.
    """
    keys = [SERIES, settings.cycle_column]
    checks = [
        (agg_func(source), name, threshold)
        for source, agg_func, name, threshold in (
            ("ewma", F.avg, "ewma_mean", "ewma_thr"),
            ("cusum_pos", F.max, "cusum_max", "cusum_thr"),
        )
        if source in signal.columns
    ]
    if not checks:
        return cycles.select(*keys, F.lit(False).alias("drift_any_tuned"))

    cycle_readings = signal.rows.where(F.col(settings.cycle_column).isNotNull())
    cycle_stats = store(
        cycle_readings.groupBy(*keys).agg(
            *(expr.alias(name) for expr, name, _ in checks)
        ),
        "drift-levels",
    )
    for _, name, threshold in checks:
        cycle_stats = with_quantiles(
            cycle_stats,
            [SERIES],
            name,
            {threshold: settings.drift.tuning_quantile},
            signal.sizes,
        )
    is_outlier = functools.reduce(
        operator.and_, (F.col(name) > F.col(threshold) for _, name, threshold in checks)
    )
    return (
        cycles.select(*keys)
        .join(cycle_stats, keys, "left")
        .withColumn("drift_any_tuned", null_to_false(is_outlier))
    )


@series_operator
def sweep_drift_limits(
    signal: Ordered,
    alphas: Sequence[float],
    limits: Sequence[float],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the readings and cycles flagged per series for each combination of smoothing factor and threshold."""
    rule = DriftRule.of(settings)
    cycle_col = settings.cycle_column
    alpha_by_column = {f"excess_{index}": alpha for index, alpha in enumerate(alphas)}
    smoothed = _with_ewma_baselines(
        with_shutdown_flags(signal, settings).select(
            cycle_col, CURRENT, "shutdown_break"
        ),
        alpha_by_column,
    )
    signal = smoothed.with_columns(
        {name: rule.excess(F.col(name)) for name in alpha_by_column}
    )
    grid_aggregates = [
        F.struct(
            F.lit(float(alpha)).alias("ewma_alpha"),
            F.lit(float(limit)).alias("cusum_h"),
            F.count_if(F.col(name) > limit).alias("hits"),
            F.max(name).alias("peak"),
        )
        for name, alpha in alpha_by_column.items()
        for limit in limits
    ]
    per_cycle = signal.rows.groupBy(SERIES, cycle_col).agg(
        F.array(*grid_aggregates).alias("cells")
    )
    return (
        per_cycle.select(SERIES, cycle_col, F.inline("cells"))
        .groupBy(SERIES, "ewma_alpha", "cusum_h")
        .agg(
            F.sum("hits").alias("n_readings"),
            F.count_if((F.col("hits") > 0) & F.col(cycle_col).isNotNull()).alias(
                "n_cycles"
            ),
            F.max("peak").alias("max_cusum"),
        )
    )
