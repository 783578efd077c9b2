"""Single-pass spike and drift detection across a fleet with per-motor thresholds."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import is_finite
from cyclewatch.operators.drift import DriftRule, apply_drift_rule, with_shutdown_flags
from cyclewatch.operators.prepare import CycleProgress
from cyclewatch.operators.spikes import SpikeRule, apply_spike_rule
from cyclewatch.ordering import Ordered, helper_column, series_operator
from cyclewatch.schema import SERIES
from cyclewatch.settings import DEFAULTS, Z_THRESHOLD_RANGE, Settings
from cyclewatch.workspace import store


def z_threshold_allowed(value: Column) -> Column:
    return value.between(*Z_THRESHOLD_RANGE)


def ewma_alpha_allowed(value: Column) -> Column:
    return (value > 0) & (value < 1)


def _is_positive(value: Column) -> Column:
    return value > 0


def _setting_or_default(
    path: str, default: float, is_valid: Callable[[Column], Column] = is_finite
) -> Column:
    """Return the manually maintained setting at `path`, or `default` if it is null, non-finite or out of range."""
    value = F.col(path)
    return F.when(is_finite(value) & is_valid(value), value).otherwise(float(default))


def _rule_limit_columns(
    settings: Settings, max_series_length: int
) -> dict[str, Column]:
    """Build the `SpikeRule` and `DriftRule` fields from a row of motor settings, which may be all null."""
    spike, drift = settings.spike, settings.drift
    sampling_sec = _setting_or_default(
        "sampling_sec", settings.sampling_sec, _is_positive
    )
    window_rows = spike.window_sec / sampling_sec
    duration_rows = (
        _setting_or_default(
            "spike.min_duration_sec", spike.min_duration_sec, _is_positive
        )
        / sampling_sec
    )
    z_threshold = _setting_or_default(
        "spike.z_threshold", spike.z_threshold, z_threshold_allowed
    )

    # A window or duration too long for any series yields no z-score or no spike. The fallback values
    # below give the same result without the cost of a large window.
    window_fits = window_rows <= 2 * max_series_length + 1
    duration_fits = duration_rows <= max_series_length
    return {
        "inrush_mask_sec": _setting_or_default(
            "inrush_mask_sec", settings.inrush_mask_sec
        ),
        "z_threshold": F.when(duration_fits, z_threshold).otherwise(math.inf),
        "pct_over_baseline": _setting_or_default(
            "spike.pct_over_baseline", spike.pct_over_baseline
        ),
        "window_rows": F.greatest(F.lit(1), F.when(window_fits, F.ceil(window_rows))),
        "duration_rows": F.greatest(
            F.lit(1), F.when(duration_fits, F.ceil(duration_rows))
        ),
        "ewma_alpha": _setting_or_default(
            "drift.ewma_alpha", drift.ewma_alpha, ewma_alpha_allowed
        ),
        "cusum_k": _setting_or_default("drift.cusum_k", drift.cusum_k),
        "cusum_h": _setting_or_default("drift.cusum_h", drift.cusum_h),
        "reset_on_shutdown": F.coalesce(
            "drift.reset_on_shutdown", F.lit(drift.reset_on_shutdown)
        ),
    }


@series_operator
def detect_per_motor(
    signal: Ordered, motor_settings: DataFrame, settings: Settings = DEFAULTS
) -> Ordered:
    """Run `detect_spikes` and `detect_drift` with each motor's row of `motor_settings`.

    `settings` provides the defaults for motors without a row and for values that are missing or out of range.
    The limits are joined to the readings as a struct column, so the query plan is the same for any number of motors.
    """
    limits_col = helper_column("limits")
    limits = _rule_limit_columns(settings, signal.sizes.longest)
    limits_struct = F.struct(*(value.alias(name) for name, value in limits.items()))
    motors = signal.rows.select(SERIES).distinct().join(motor_settings, SERIES, "left")
    motor_limits = store(
        motors.select(SERIES, limits_struct.alias(limits_col)), "motor-limits"
    )

    spike_rule, drift_rule = (
        rule_cls(*(F.col(limits_col)[name] for name in rule_cls._fields))
        for rule_cls in (SpikeRule, DriftRule)
    )

    signal = CycleProgress(settings.cycle_column).with_history(
        with_shutdown_flags(signal, settings)
    )
    signal = signal.stored_if_cut("placed").attach(motor_limits, [SERIES])
    return apply_drift_rule(
        apply_spike_rule(signal, spike_rule, settings.cycle_column),
        drift_rule,
        settings,
    ).drop(limits_col)
