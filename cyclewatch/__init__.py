"""Fault detection on Spark for cyclic sensor signals, such as conveyor motor current."""

from cyclewatch.models.base import AnomalyModel
from cyclewatch.models.forest import IsolationForest
from cyclewatch.models.growing import GrowingForest
from cyclewatch.operators.cleaning import chain
from cyclewatch.operators.cycles import (
    CycleTransform,
    aggregate_cycles,
    compare_cycles,
    cycle_and_series_stats,
    cycle_diagnostics,
    cycle_traces,
    inspect_cycles,
    per_cycle_stats,
    request_cycles,
    transform_cycles,
)
from cyclewatch.operators.drift import detect_drift, tune_drift
from cyclewatch.operators.events import event_log, overall_cycle_severity
from cyclewatch.operators.features import segment_features
from cyclewatch.operators.fusion import fuse_risk, fuse_verdicts, summarize_cycles
from cyclewatch.operators.prepare import as_single_series, flag_gaps, prepare_readings
from cyclewatch.operators.reports import anomaly_report
from cyclewatch.operators.shape import detect_shape, normalize_cycles
from cyclewatch.operators.spikes import detect_spikes, mask_inrush
from cyclewatch.operators.validation import require_valid, validation_report
from cyclewatch.ordering import Ordered
from cyclewatch.plans.composed import Stage, run_stages
from cyclewatch.plans.jobs import (
    convert_exports,
    find_gaps_and_spikes,
    preprocess_exports,
    run_detection,
    run_detection_on_exports,
    save_reports,
    transform_exports,
)
from cyclewatch.plans.pipelines import fit_pipeline, load_pipeline, make_pipeline
from cyclewatch.plans.run import DetectionRun
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import temporary_workspace

__all__ = [
    "AnomalyModel",
    "CycleTransform",
    "DEFAULTS",
    "DetectionRun",
    "GrowingForest",
    "IsolationForest",
    "Ordered",
    "Settings",
    "Stage",
    "aggregate_cycles",
    "anomaly_report",
    "as_single_series",
    "chain",
    "compare_cycles",
    "convert_exports",
    "cycle_and_series_stats",
    "cycle_diagnostics",
    "cycle_traces",
    "detect_drift",
    "detect_shape",
    "detect_spikes",
    "event_log",
    "find_gaps_and_spikes",
    "fit_pipeline",
    "flag_gaps",
    "fuse_risk",
    "fuse_verdicts",
    "inspect_cycles",
    "load_pipeline",
    "make_pipeline",
    "mask_inrush",
    "normalize_cycles",
    "overall_cycle_severity",
    "per_cycle_stats",
    "prepare_readings",
    "preprocess_exports",
    "request_cycles",
    "require_valid",
    "run_detection",
    "run_detection_on_exports",
    "run_stages",
    "save_reports",
    "segment_features",
    "summarize_cycles",
    "temporary_workspace",
    "transform_cycles",
    "transform_exports",
    "tune_drift",
    "validation_report",
]
