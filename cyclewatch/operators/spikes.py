"""Spike detection: a sustained jump in current outside the start-up inrush indicates an electrical fault."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import (
    EPSILON,
    OVERFLOW_THRESHOLD,
    OVERFLOW_SCALE_FACTOR,
    null_to_false,
    seconds_between,
    integer_divide,
)
from cyclewatch.operators.prepare import CycleProgress
from cyclewatch.ordering import POSITION, Ordered, helper_column, series_operator
from cyclewatch.ordering.ordered import TrailingWindow
from cyclewatch.ordering.scans import cumulative_window
from cyclewatch.schema import CURRENT, SERIES, TIME, require_columns
from cyclewatch.settings import DEFAULTS, Settings

_log = logging.getLogger(__name__)

# Up to this window size, an unrolled sum is cheaper than the sorts required by `_striped_moments`.
_MAX_UNROLLED_WINDOW_ROWS = 40

# Window moments use deltas from a reference reading in the window, multiplied by `_SCALE`: the latest
# reading's delta, the sum of deltas and the sum of squared deltas. All three are 0 for a constant signal.
_SCALE, _OWN, _TOTAL, _SQUARES = map(
    helper_column, ("scale", "own", "total", "squares")
)


class SpikeRule(NamedTuple):
    """Spike detection thresholds. Each is a constant, or a column if it varies by motor."""

    inrush_mask_sec: float | Column
    z_threshold: float | Column
    pct_over_baseline: float | Column
    window_rows: int | Column
    duration_rows: int | Column

    @classmethod
    def of(cls, settings: Settings) -> SpikeRule:
        spike = settings.spike
        window_rows = settings.samples(spike.window_sec)
        # Upper bound on the z-score of a value within its own sample (Shiffler, 1988).
        max_z = (window_rows - 1) / math.sqrt(window_rows)
        if spike.z_threshold >= max_z:
            _log.warning(
                "No spike can be flagged: z_threshold is %g, but z stays below %.2f in a window of %d readings.",
                spike.z_threshold,
                max_z,
                window_rows,
            )
        return cls(
            inrush_mask_sec=settings.inrush_mask_sec,
            z_threshold=spike.z_threshold,
            pct_over_baseline=spike.pct_over_baseline,
            window_rows=window_rows,
            duration_rows=settings.samples(spike.min_duration_sec),
        )

    def is_candidate(self) -> Column:
        exceeds_thresholds = (F.col("z") > self.z_threshold) & (
            F.col("pct_over_baseline") > self.pct_over_baseline
        )
        return null_to_false(exceeds_thresholds) & ~F.col("inrush_mask")

    def is_spike(self, window: WindowSpec) -> Column:
        last_non_candidate = F.max(F.when(~self.is_candidate(), F.col(POSITION))).over(
            cumulative_window(window)
        )
        return (
            F.col(POSITION) - F.coalesce(last_non_candidate, F.lit(-1))
            >= self.duration_rows
        )


def _inrush_columns(
    progress: CycleProgress, mask_sec: float | Column
) -> dict[str, Column]:
    elapsed = seconds_between(F.col(progress.began), F.col(TIME))
    return {
        "cycle_time_sec": elapsed,
        "inrush_mask": null_to_false(elapsed <= mask_sec),
    }


@series_operator
def mask_inrush(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Add `cycle_time_sec`, the seconds since the cycle's first reading, and `inrush_mask`.

    A motor draws inrush current on every start, which must not be flagged as a spike.
    """
    progress = CycleProgress(settings.cycle_column)
    return progress.with_history(signal).with_columns(
        _inrush_columns(progress, settings.inrush_mask_sec)
    )


def _unrolled_moments(
    df: DataFrame, trailing: TrailingWindow, window_rows: int
) -> DataFrame:
    """Compute window moments with unrolled sums.

    Spark recomputes a sliding `stddev` for every row, which is far slower than plain sums in generated code.
    """
    values_col = helper_column("recent")
    df = df.withColumn(
        values_col,
        F.collect_list(F.col(CURRENT).cast("double")).over(trailing(window_rows)),
    )
    may_overflow = (
        F.greatest(F.array_max(values_col), -F.array_min(values_col))
        > OVERFLOW_THRESHOLD
    )
    deltas = [
        f"nvl(get({values_col}, {index}) * {_SCALE} - {CURRENT} * {_SCALE}, 0)"
        for index in range(window_rows)
    ]
    sums = {
        _OWN: "0d",
        _TOTAL: " + ".join(deltas),
        _SQUARES: " + ".join(f"{delta} * {delta}" for delta in deltas),
    }
    scaled = df.withColumn(
        _SCALE, F.when(may_overflow, OVERFLOW_SCALE_FACTOR).otherwise(1.0)
    )
    return scaled.withColumns({name: F.expr(expr) for name, expr in sums.items()}).drop(
        values_col
    )


def _striped_moments(signal: Ordered, window_rows: Column) -> DataFrame:
    """Compute window moments at a cost independent of the window size.

    Anchor readings are spaced `window_rows` apart, so each window contains exactly one. Cumulative sums
    run forward and backward from each anchor, and a window's total is the sum of those at its two ends.
    """
    row_index = F.col(POSITION)
    current = F.col(CURRENT).cast("double")
    anchor, forward, backward, scales = *map(
        helper_column, ("anchor", "forward", "backward")
    ), (1.0, OVERFLOW_SCALE_FACTOR)

    def with_cumulative_sums(
        df: DataFrame, name: str, stripe: Column, order: Column
    ) -> DataFrame:
        window = cumulative_window(
            Window.partitionBy(*signal.partition, name).orderBy(order)
        )
        deltas = [current * scale - F.col(anchor) * scale for scale in scales]
        sums = [
            F.sum(term).over(window)
            for delta in deltas
            for term in (delta, delta * delta)
        ]
        anchored = df.withColumn(name, stripe).withColumn(
            anchor, F.first(current).over(window)
        )
        return anchored.withColumn(name, F.array(*sums))

    df = with_cumulative_sums(
        signal.rows,
        backward,
        integer_divide(row_index + window_rows - 1, window_rows),
        row_index.desc(),
    )
    strided_window = Window.partitionBy(
        *signal.partition, row_index % F.greatest(window_rows - 1, F.lit(1))
    ).orderBy(row_index)
    df = df.withColumn(backward, F.lag(backward).over(strided_window))
    df = with_cumulative_sums(
        df, forward, integer_divide(row_index, window_rows), row_index
    )

    window_sums = (
        F.col(forward)[index] + F.zeroifnull(F.col(backward)[index])
        for index in range(2 * len(scales))
    )
    total, sum_squares, scaled_total, scaled_sum_squares = window_sums
    in_range = sum_squares < OVERFLOW_THRESHOLD * OVERFLOW_THRESHOLD
    scale = F.when(in_range, 1.0).otherwise(OVERFLOW_SCALE_FACTOR)
    moments = {
        _SCALE: scale,
        _OWN: current * scale - F.col(anchor) * scale,
        _TOTAL: F.when(in_range, total).otherwise(scaled_total),
        _SQUARES: F.when(in_range, sum_squares).otherwise(scaled_sum_squares),
    }
    return df.withColumns(moments).drop(anchor, forward, backward)


def _with_z(
    signal: Ordered, trailing: TrailingWindow, window_rows: int | Column
) -> DataFrame:
    """Add `z`, the current's rolling z-score using the sample standard deviation. Null until the window is half full."""
    if isinstance(window_rows, int) and window_rows <= _MAX_UNROLLED_WINDOW_ROWS:
        df = _unrolled_moments(signal.rows, trailing, window_rows)
    else:
        df = _striped_moments(signal, F.lit(window_rows))
    count = F.least(F.col(POSITION) + 1, F.lit(window_rows))
    mean = F.col(_TOTAL) / count
    stddev = F.sqrt(
        F.greatest(
            F.try_divide(F.col(_SQUARES) - F.col(_TOTAL) * mean, count - 1), F.lit(0.0)
        )
    )
    z = (F.col(_OWN) - mean) / (stddev + EPSILON * F.col(_SCALE))
    has_min_rows = count >= F.greatest(F.lit(2), integer_divide(F.lit(window_rows), 2))
    return df.withColumn("z", F.when(has_min_rows, z)).drop(
        _SCALE, _OWN, _TOTAL, _SQUARES
    )


def _with_statistics(
    signal: Ordered, trailing: TrailingWindow, progress: CycleProgress, rule: SpikeRule
) -> DataFrame:
    baseline = F.col(progress.baseline)
    return _with_z(signal, trailing, rule.window_rows).withColumns(
        {
            **_inrush_columns(progress, rule.inrush_mask_sec),
            "cycle_baseline": baseline,
            "pct_over_baseline": F.try_divide(
                F.col(CURRENT) - baseline, baseline + EPSILON
            ),
        }
    )


def apply_spike_rule(signal: Ordered, rule: SpikeRule, cycle_column: str) -> Ordered:
    """Like `detect_spikes`, but take a `SpikeRule`, whose thresholds may be columns."""
    require_columns(signal.columns, [TIME, cycle_column, CURRENT], "Spike detection")
    progress = CycleProgress(cycle_column)

    def flag_spikes(df: DataFrame, trailing: TrailingWindow) -> DataFrame:
        stats_df = _with_statistics(signal.with_rows(df), trailing, progress, rule)
        return stats_df.withColumn("spike_flag", rule.is_spike(signal.window()))

    return (
        progress.with_history(signal)
        .numbered()
        .sliding(rule.window_rows + rule.duration_rows - 2, flag_spikes)
    )


@series_operator
def detect_spikes(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Flag the finite readings that complete a run of consecutive spike candidates.

    A candidate has a high z-score over the last few seconds (`z`, whose window includes the reading and
    spans cycle boundaries), is well above its cycle's running mean (`cycle_baseline`,
    `pct_over_baseline`) and is outside the `inrush_mask`. `spike_flag` is set once the run of candidates
    reaches the minimum duration.
    """
    return apply_spike_rule(signal, SpikeRule.of(settings), settings.cycle_column)


@series_operator
def sweep_spike_limits(
    signal: Ordered,
    z_thresholds: Sequence[float],
    durations: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the readings and cycles flagged per series for each combination of z threshold and duration (in rows).

    The statistics are computed once, and the parameter grid is exploded only after aggregation.
    """
    progress = CycleProgress(settings.cycle_column)
    rule = SpikeRule.of(settings)
    durations = sorted(set(durations))

    def with_min_z(
        subset: Ordered, df: DataFrame, trailing: TrailingWindow
    ) -> DataFrame:
        # A run exceeds every threshold below its minimum z, so one value per duration covers all thresholds.
        eligible_z = F.when(
            rule._replace(z_threshold=-math.inf).is_candidate(), F.col("z")
        ).otherwise(-math.inf)
        min_z_cols = {
            f"lowest_z_{duration}": F.when(
                F.col(POSITION) >= duration - 1,
                F.min(eligible_z).over(trailing(duration)),
            )
            for duration in durations
        }
        return _with_statistics(
            subset.with_rows(df), trailing, progress, rule
        ).withColumns(min_z_cols)

    def compute_statistics(subset: Ordered) -> Ordered:
        lookback_rows = rule.window_rows + durations[-1] - 2
        return (
            progress.with_history(subset)
            .numbered()
            .sliding(lookback_rows, partial(with_min_z, subset))
        )

    stats_df = signal.by_length(compute_statistics).rows
    grid = [
        (float(threshold), duration)
        for threshold in z_thresholds
        for duration in durations
    ]
    cycle_counts = stats_df.groupBy(SERIES, settings.cycle_column).agg(
        F.array(
            *(
                F.count_if(F.col(f"lowest_z_{duration}") > threshold)
                for threshold, duration in grid
            )
        ).alias("hits")
    )
    grid_results = F.arrays_zip(
        F.lit([threshold for threshold, _ in grid]).alias("z_threshold"),
        F.lit([duration for _, duration in grid]).alias("min_rows"),
        "hits",
    )
    return (
        cycle_counts.select(SERIES, F.inline(grid_results))
        .groupBy(SERIES, "z_threshold", "min_rows")
        .agg(
            F.sum("hits").alias("n_readings"),
            F.count_if(F.col("hits") > 0).alias("n_cycles"),
        )
    )
