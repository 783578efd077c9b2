"""Column names shared by all operators, and the declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

SERIES = "series_id"
SEQ = "seq"
TIME = "datetime"
MACHINE = "mc"
CYCLE = "cycle_counter"
CURRENT = "current"
SEGMENT = "cycle_segment_id"

TABLE_SCHEMAS = {
    "readings": (
        "seq bigint, series_id string, datetime timestamp_ntz, mc string, cycle_counter bigint, "
        "date date, current double"
    ),
    "reading_feed": (
        "arrival_no bigint, seq bigint, series_id string, datetime timestamp_ntz, mc string, cycle_counter bigint, "
        "date date, current double"
    ),
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "motor_settings": (
        "series_id string, sampling_sec double, cycle_boundary string, inrush_mask_sec double, "
        "spike struct<z_threshold: double, pct_over_baseline: double, min_duration_sec: double>, "
        "drift struct<ewma_alpha: double, cusum_k: double, cusum_h: double, reset_on_shutdown: boolean>, "
        "risk_weights struct<spike: double, drift: double, shape: double, model: double, dropout: double>"
    ),
    "detector_notices": (
        "notice_id bigint, series_id string, cycle_counter bigint, datetime timestamp_ntz, "
        "detector_name string, severity string, details string"
    ),
    "cycle_requests": "request_id bigint, series_id string, cycle_counter bigint, label string",
    "inspections": (
        "inspection_id bigint, series_id string, cycle_counter bigint, inspected_at timestamp_ntz, faulty boolean"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by a processing step."""


def find_missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from `columns`, preserving their order."""
    available = set(columns)
    return [name for name in dict.fromkeys(required) if name not in available]


def require_columns(
    columns: Iterable[str], required: Iterable[str], step_name: str
) -> None:
    """Fail fast if required columns are missing, naming the step and each missing column."""
    if missing := find_missing_columns(columns, required):
        raise MissingColumnsError(
            f"{step_name} needs columns that the input lacks: {', '.join(missing)}"
        )
