"""User-defined pipelines composed of built-in or custom detectors and models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame

from cyclewatch.models.base import AnomalyModel
from cyclewatch.models.distance import CurrentDeviation
from cyclewatch.operators.prepare import filter_finite_readings
from cyclewatch.ordering import Ordered
from cyclewatch.plans.detectors import (
    CumulativeDriftDetector,
    Detector,
    DriftDetector,
    DropoutDetector,
    SpikeDetector,
)
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import store

_log = logging.getLogger(__name__)

Catalog = Mapping[str, Callable[[Settings], Detector | AnomalyModel]]

BUILT_IN_STAGES: Catalog = {
    "spike": SpikeDetector,
    "drift": DriftDetector,
    "cumulative_drift": CumulativeDriftDetector,
    "dropout": DropoutDetector,
    "current_deviation": CurrentDeviation,
}


@dataclass(frozen=True)
class Stage:
    """A detector or model identified by `name`. `changes` overrides the run's settings for this stage only."""

    name: str
    changes: Mapping[str, Any] = field(default_factory=dict)


class ComposedRun(NamedTuple):
    """The readings with the output of all successful stages, and error messages keyed by failed stage name."""

    readings: DataFrame
    failures: dict[str, str]


def run_stages(
    readings: DataFrame,
    stages: Sequence[Stage | str],
    settings: Settings = DEFAULTS,
    own_stages: Catalog | None = None,
    stop_on_error: bool = False,
) -> ComposedRun:
    """Run `stages` in order on the finite readings.

    A detector adds its output columns. A model adds `<name>_score` and is first fitted to the readings
    if it is not already fitted. `own_stages` registers custom stages, mapping each name to a class or
    factory that takes the settings. An unknown name raises before any work is done. By default, a
    failed stage is skipped and reported, and the remaining stages still run.
    """
    catalog = {**BUILT_IN_STAGES, **(own_stages or {})}
    stage_specs = [
        Stage(stage) if isinstance(stage, str) else stage for stage in stages
    ]
    if unknown := [stage.name for stage in stage_specs if stage.name not in catalog]:
        raise ValueError(
            f"Unknown stages: {', '.join(unknown)}. Known ones: {', '.join(catalog)}"
        )
    steps = [
        (stage.name, catalog[stage.name](settings.updated(stage.changes)))
        for stage in stage_specs
    ]

    signal = filter_finite_readings(Ordered.of(readings))
    failures = {}
    for name, step in steps:
        try:
            signal = _apply_stage(name, step, signal)
        except Exception as error:
            if stop_on_error or is_cluster_failure(error):
                raise
            failures[name] = format_error(error)
            _log.warning("Stage %s failed and was skipped: %s", name, failures[name])
    return ComposedRun(signal.frame, failures)


def _apply_stage(name: str, step: Detector | AnomalyModel, signal: Ordered) -> Ordered:
    """Apply one stage. Built-in stages stay lazy; custom ones are materialized so errors are attributed to them."""
    is_built_in = type(step) in BUILT_IN_STAGES.values()
    if isinstance(step, Detector):
        result = step.transform(signal if is_built_in else signal.frame)
    else:
        model = step if step.is_fitted else step.fit(signal.frame, signal.sizes)
        scored = model.score(
            signal.rows if is_built_in else signal.frame
        ).withColumnRenamed("score", f"{name}_score")
        result = signal.with_rows(scored) if is_built_in else scored
    return result if is_built_in else Ordered.of(store(result, "stage"))


def is_cluster_failure(error: Exception) -> bool:
    """Return whether `error` is a potentially retryable cluster or storage failure rather than a code error.

    PySpark converts errors in user code and expressions to its own types and leaves the rest as `Py4JError`.
    """
    return isinstance(error, Py4JError)


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".strip()
