"""Clean raw readings and split each series into segments.

Readings are always ordered by `seq`, never by time: loggers send duplicate and late samples, so
timestamps are not monotonic. A *cycle* is all readings of a series with the same counter value,
contiguous or not. A *segment* is a contiguous run of one counter value; a shutdown also ends it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import (
    finite_or_null,
    null_to_false,
    is_finite,
    seconds_between,
    constant_join_key,
)
from cyclewatch.ordering import (
    POSITION,
    Ordered,
    first_value,
    group_total,
    helper_column,
    position,
    previous,
    previous_where,
    running_sum,
    series_operator,
)
from cyclewatch.schema import (
    CURRENT,
    CYCLE,
    SEGMENT,
    SEQ,
    SERIES,
    TIME,
    require_columns,
)
from cyclewatch.settings import DEFAULTS, Settings

_ALL_FINITE = helper_column("all_finite")
IS_SEGMENT_START = helper_column("opens_segment")

# When a series is resumed partway through, this column holds the prior state on its first reading.
RESUME_STATE = "resumed_from"
RESUME_STATE_TYPES = {
    "ewma": "double",
    "cycle_baseline": "double",
    "cycle_began": "timestamp_ntz",
    "cycle_readings": "long",
}


def as_single_series(readings: DataFrame, name: str = "signal") -> DataFrame:
    """Add a constant series key so that data without one is treated as a single series."""
    return readings.withColumn(SERIES, constant_join_key(name, SEQ))


def counter_column(settings: Settings) -> str:
    """Return the name of the input column whose value changes mark segment boundaries."""
    return CYCLE if settings.cycle_column == SEGMENT else settings.cycle_column


def increment_with_resume_state(
    signal: Ordered, from_state: Callable[[Column], Column], increment: Column
) -> Column:
    """Return a reading's contribution to a running aggregate.

    This is the accumulated value from `RESUME_STATE` where that is set, and `increment` otherwise.
    """
    if RESUME_STATE not in signal.columns:
        return increment
    return F.when(F.col(RESUME_STATE).isNull(), increment).otherwise(
        from_state(F.col(RESUME_STATE))
    )


def filter_finite_readings(signal: Ordered) -> Ordered:
    """Drop readings whose current is null, NaN or infinite. No-op if the signal is already filtered."""
    if _ALL_FINITE in signal.columns:
        return signal
    require_columns(signal.columns, [CURRENT], "Dropping missing readings")
    return signal.where(is_finite(F.col(CURRENT))).with_columns(
        {_ALL_FINITE: F.lit(True)}
    )


@series_operator
def with_gaps(signal: Ordered) -> Ordered:
    """Add `dt_diff`, the seconds since the previous reading. It may be negative, and is null if either time is null."""
    require_columns(signal.columns, [TIME], "Measuring gaps")
    prev_time_col = helper_column("time_before")
    lagged = signal.scan({prev_time_col: previous(F.col(TIME)), POSITION: position()})
    return lagged.with_columns(
        {"dt_diff": seconds_between(F.col(prev_time_col), F.col(TIME))}
    ).drop(prev_time_col)


def gap_flags(gap: Column, settings: Settings) -> dict[str, Column]:
    """Return the `medium_gap` and `shutdown_break` flags for a gap in seconds. Gaps between the two ranges get neither."""
    min_gap, max_gap = settings.medium_gap_range_sec
    return {
        "medium_gap": null_to_false((gap >= min_gap) & (gap < max_gap)),
        "shutdown_break": null_to_false(gap >= settings.shutdown_threshold_sec),
    }


@series_operator
def flag_gaps(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Add `dt_diff`, `medium_gap` and `shutdown_break` without filtering any readings."""
    return with_gaps(signal).with_columns(gap_flags(F.col("dt_diff"), settings))


@series_operator
def prepare_readings(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Drop missing readings, flag gaps and number each series' segments from 1.

    Adds `dt_diff`, `medium_gap`, `shutdown_break`, `cycle_start` and `cycle_segment_id`. Zero currents
    mean idle and are kept. The flags describe gaps between retained readings, but only a gap in the
    raw log, which includes missing readings, ends a segment. Each reading with a null counter forms
    its own segment. If `drop_missing` is disabled, missing readings are kept with a null current.
    """
    return assign_segment_ids(mark_boundaries(signal, settings))


def mark_boundaries(signal: Ordered, settings: Settings) -> Ordered:
    """Run the first step of `prepare_readings`: compute everything except segment IDs in a single window."""
    counter = counter_column(settings)
    require_columns(signal.columns, [TIME, counter, CURRENT], "Preparing readings")
    time = F.col(TIME)
    is_retained = is_finite(F.col(CURRENT)) if settings.drop_missing else F.lit(True)
    scans = {
        "logged_before": previous(time),
        "kept_before": previous_where(is_retained, time),
        "counter_before": previous_where(is_retained, F.col(counter)),
        "kept_so_far": running_sum(is_retained.cast("long")),
    }
    lagged = signal.scan(scans)
    if settings.drop_missing:
        cleaned = filter_finite_readings(lagged)
    else:
        cleaned = lagged.with_columns({CURRENT: finite_or_null(F.col(CURRENT))})

    gap = F.col("dt_diff")
    prev_raw_time = F.col("logged_before")
    prev_retained_time = F.col("kept_before")
    raw_gap = F.when(prev_raw_time == prev_retained_time, gap).otherwise(
        seconds_between(prev_raw_time, time)
    )
    cycle_start = ~null_to_false(F.col(counter) == F.col("counter_before"))
    segment_start = (
        cycle_start | null_to_false(raw_gap > settings.shutdown_threshold_sec)
    ).cast("long")
    return (
        cleaned.with_columns(
            {
                "dt_diff": seconds_between(prev_retained_time, time),
                POSITION: F.col("kept_so_far") - 1,
            }
        )
        .with_columns(
            {
                **gap_flags(gap, settings),
                "cycle_start": cycle_start,
                IS_SEGMENT_START: segment_start,
            }
        )
        .drop(*scans)
    )


def assign_segment_ids(signal: Ordered) -> Ordered:
    """Run the second step of `prepare_readings`: number the segments. Other operators may run between the steps."""
    return signal.scan({SEGMENT: running_sum(F.col(IS_SEGMENT_START))}).drop(
        IS_SEGMENT_START
    )


class CycleProgress:
    """Helper columns that locate a reading within its cycle, computed in one window and shared across operators."""

    def __init__(self, cycle_column: str) -> None:
        self.cycle_column = cycle_column
        self.index, self.length, self.began, self.baseline = (
            helper_column(f"{cycle_column}_{suffix}")
            for suffix in ("index", "length", "began", "baseline")
        )

    def with_positions(self, signal: Ordered) -> Ordered:
        """Return the finite readings with their zero-based `index` in the cycle and the cycle's `length`."""
        signal = self._checked(signal)
        if self.length in signal.columns:
            return signal
        return signal.scan(
            {self.index: position(), self.length: group_total(F.lit(1))},
            [self.cycle_column],
        )

    def with_history(self, signal: Ordered) -> Ordered:
        """Like `with_positions`, but also add the cycle's start time (`began`) and running mean current (`baseline`)."""
        signal = self._checked(signal, TIME)
        if self.baseline in signal.columns:
            return signal

        def sum_from_state(state: Column) -> Column:
            return F.zeroifnull(state.cycle_baseline * state.cycle_readings)

        scans = {
            self.index: running_sum(
                increment_with_resume_state(
                    signal, lambda state: state.cycle_readings, F.lit(1)
                )
            ),
            self.length: group_total(F.lit(1)),
            self.began: first_value(
                increment_with_resume_state(
                    signal, lambda state: state.cycle_began, F.col(TIME)
                )
            ),
            self.baseline: running_sum(
                increment_with_resume_state(signal, sum_from_state, F.col(CURRENT))
            ),
        }
        in_cycle = F.col(self.cycle_column).isNotNull()
        return signal.scan(scans, [self.cycle_column]).with_columns(
            {
                self.index: F.col(self.index) - 1,
                self.began: F.when(in_cycle, F.col(self.began)),
                self.baseline: F.when(
                    in_cycle, F.col(self.baseline) / F.col(self.index)
                ),
            }
        )

    def _checked(self, signal: Ordered, *columns: str) -> Ordered:
        require_columns(
            signal.columns, [self.cycle_column, CURRENT, *columns], "Following cycles"
        )
        return filter_finite_readings(signal)
