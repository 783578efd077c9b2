"""Registry of streaming jobs by name. Each job takes its source stream, a dedicated folder and the settings."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from cyclewatch.operators.prepare import counter_column
from cyclewatch.plans.detectors import SpikeDetector
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.streaming import (
    aggregates,
    detection,
    exports,
    late,
    segments,
    verdicts,
)
from cyclewatch.streaming.sinks import LiveJob
from cyclewatch.streaming.sources import stream_exports, stream_table

_CSV = "CSV exports"


class JobKind(NamedTuple):
    """A job's input source and factory function."""

    source: str
    make: Callable[[Any, str, Settings], LiveJob]


LIVE_JOBS = {
    "spikes": JobKind("readings", detection.spike_job),
    "drift": JobKind("readings", detection.drift_job),
    "events": JobKind("readings", detection.event_job),
    "alerts": JobKind("readings", detection.alert_job),
    "totals": JobKind("readings", detection.totals_job),
    "features": JobKind("readings", segments.feature_job),
    "shapes": JobKind("readings", segments.shape_job),
    "verdicts": JobKind("readings", verdicts.verdict_job),
    "late-readings": JobKind("reading_feed", late.late_readings_job),
    "cycle-stats": JobKind("readings", aggregates.cycle_stats_job),
    "cycle-severity": JobKind(
        "detector_notices",
        lambda df, folder, _: aggregates.cycle_severity_job(df, folder),
    ),
    "alert-budget": JobKind("detector_notices", aggregates.alert_budget_job),
    "ingest": JobKind(
        _CSV, lambda stream, folder, _: exports.ingest_job(stream, folder)
    ),
    "flag-exports": JobKind(_CSV, exports.flagging_job),
    "chunks": JobKind(
        _CSV,
        lambda stream, folder, settings: exports.chunk_detection_job(
            stream, folder, SpikeDetector(settings)
        ),
    ),
}


def open_job(
    spark: SparkSession,
    name: str,
    input_dir: str,
    folder: str,
    settings: Settings = DEFAULTS,
    **csv_options: Any,
) -> LiveJob:
    """Create the job `name` for files arriving in `input_dir`. Its table and checkpoint are stored in `folder`.

    For jobs on CSV exports, `csv_options` (dialect, extra columns, reader options) are passed to `stream_exports`.
    """
    source, factory = LIVE_JOBS[name]
    if source == _CSV:
        stream = stream_exports(
            spark, input_dir, cycle_column=counter_column(settings), **csv_options
        )
    elif csv_options:
        raise ValueError(
            f"The job {name} reads Parquet files and takes no CSV options."
        )
    else:
        stream = stream_table(spark, input_dir, source)
    return factory(stream, folder, settings)
