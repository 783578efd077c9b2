"""Dropout detection: sustained near-zero current indicates a power loss or a failed sensor."""

from __future__ import annotations

from pyspark.sql import functions as F

from cyclewatch.operators.prepare import filter_finite_readings
from cyclewatch.ordering import (
    POSITION,
    Ordered,
    helper_column,
    running_max,
    series_operator,
)
from cyclewatch.schema import CURRENT
from cyclewatch.settings import DEFAULTS, Settings


@series_operator
def detect_dropouts(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Add `run_length` (the number of consecutive near-zero readings ending at each row) and `dropout_flag`."""
    last_active_col = helper_column("last_live")
    is_active = F.abs(F.col(CURRENT)) > settings.dropout.near_zero_amp
    with_last_active = (
        filter_finite_readings(signal)
        .numbered()
        .scan({last_active_col: running_max(F.when(is_active, F.col(POSITION)))})
    )
    run_length = F.col(POSITION) - F.coalesce(last_active_col, F.lit(-1))
    is_dropout = run_length >= settings.samples(settings.dropout.min_duration_sec)
    return with_last_active.with_columns(
        {"run_length": run_length, "dropout_flag": is_dropout}
    ).drop(last_active_col)
