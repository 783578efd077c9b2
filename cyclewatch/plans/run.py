"""An end-to-end detection run whose tables are computed lazily and cached for reuse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import is_finite
from cyclewatch.models.base import AnomalyModel
from cyclewatch.models.forest import IsolationForest
from cyclewatch.operators import events, fusion, reports
from cyclewatch.operators.audit import audit_tables, fill_missing_series
from cyclewatch.operators.drift import (
    DriftRule,
    apply_drift_rule,
    detect_drift,
    tune_drift,
    with_shutdown_flags,
)
from cyclewatch.operators.dropout import detect_dropouts
from cyclewatch.operators.features import segment_features
from cyclewatch.operators.prepare import (
    IS_SEGMENT_START,
    CycleProgress,
    counter_column,
    mark_boundaries,
    assign_segment_ids,
    with_gaps,
)
from cyclewatch.operators.shape import detect_shape
from cyclewatch.operators.spikes import detect_spikes
from cyclewatch.ordering import Ordered, series_operator
from cyclewatch.ordering.recurrences import Count
from cyclewatch.schema import (
    CURRENT,
    MACHINE,
    SEGMENT,
    SEQ,
    SERIES,
    TIME,
    require_columns,
)
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.workspace import run_concurrently, store

_LOGGED_GAP = "gap_as_logged"


def _with_spikes(signal: Ordered, settings: Settings) -> Ordered:
    progress = CycleProgress(settings.cycle_column)
    with_progress = progress.with_history(signal).stored_if_cut("placed")
    return detect_spikes(with_progress, settings).drop(
        progress.began, progress.baseline
    )


@series_operator
def flag_readings(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Run `detect_spikes` and `detect_drift` with shared shuffles."""
    return detect_drift(
        _with_spikes(with_shutdown_flags(signal, settings), settings), settings
    )


@series_operator
def prepare_and_flag(signal: Ordered, settings: Settings = DEFAULTS) -> Ordered:
    """Prepare and flag readings, equivalent to `prepare_readings` followed by `flag_readings`.

    Where possible, segment ID assignment is deferred to the pass that computes the smoothed baseline.
    For series split into chunks, this saves a shuffle and a pass.
    """
    with_boundaries = mark_boundaries(signal, settings)
    if settings.cycle_column == SEGMENT or not settings.drop_missing:
        return flag_readings(assign_segment_ids(with_boundaries), settings)
    with_spikes = _with_spikes(with_boundaries, settings)
    recurrences = {SEGMENT: Count(F.col(IS_SEGMENT_START))}
    return apply_drift_rule(
        with_spikes, DriftRule.of(settings), settings, **recurrences
    ).drop(IS_SEGMENT_START)


class DetectionRun:
    """Run all four detectors on a table of readings and expose the derived tables.

    The flagged readings are computed once and materialized; every other table derives from them.
    `model` scores the segments and defaults to one Isolation Forest per motor. It is fitted on this
    run's segments unless already fitted. `statistics` lists the per-reading statistics, such as `z` or
    `ewma`, to retain alongside the flags; by default, all statistics and input columns are retained.
    If `audited` is set, the data for `audit` is materialized in the same pass to avoid reshuffling the input.
    """

    def __init__(
        self,
        readings: DataFrame | Ordered,
        settings: Settings = DEFAULTS,
        model: AnomalyModel | None = None,
        statistics: Sequence[str] | None = None,
        audited: bool = False,
    ) -> None:
        require_columns(
            readings.columns,
            [SERIES, SEQ, TIME, counter_column(settings), CURRENT],
            "A detection run",
        )
        self.input = readings if isinstance(readings, Ordered) else Ordered.of(readings)
        self.settings = settings
        self.model = model or IsolationForest(settings)
        self._statistics = statistics
        self._audited = audited

    @cached_property
    def _first_pass(self) -> Ordered:
        return self.input.by_length(self._flagged).stored("flagged-readings")

    def _flagged(self, source: Ordered) -> Ordered:
        if self._audited:
            source = (
                with_gaps(source)
                .with_columns({_LOGGED_GAP: F.col("dt_diff")})
                .drop("dt_diff")
            )
        flagged = prepare_and_flag(source, self.settings)
        if self.settings.risk.weights.dropout > 0:
            flagged = detect_dropouts(flagged, self.settings)
        if self._statistics is not None:
            input_columns = [
                TIME,
                MACHINE,
                counter_column(self.settings),
                CURRENT,
                _LOGGED_GAP,
            ]
            retained_columns = [
                *input_columns,
                SEGMENT,
                *events.READING_EVENTS,
                "dropout_flag",
            ]
            flagged = flagged.select(
                *(name for name in retained_columns if name in flagged.columns),
                *self._statistics,
            )
        if self._audited:
            missing = source.frame.where(~is_finite(F.col(CURRENT)))
            missing = missing.select(
                *(name for name in missing.columns if name in flagged.columns)
            )
            flagged = flagged.with_more(missing)
        return flagged

    @cached_property
    def signal(self) -> Ordered:
        """`readings` as an `Ordered` signal, for chaining operators."""
        first_pass = self._first_pass
        if not self._audited:
            return first_pass
        return first_pass.with_rows(
            first_pass.rows.where(is_finite(F.col(CURRENT))).drop(_LOGGED_GAP)
        )

    @cached_property
    def audit(self) -> dict[str, DataFrame]:
        """The `audit_tables` of the input."""
        raw = (
            self._first_pass.with_columns({"dt_diff": F.col(_LOGGED_GAP)})
            if self._audited
            else with_gaps(self.input)
        )
        return audit_tables(raw, self.settings)

    @property
    def readings(self) -> DataFrame:
        """The prepared readings with their spike and drift results."""
        return self.signal.frame

    @cached_property
    def features(self) -> DataFrame:
        return store(segment_features(self.signal, self.settings), "features")

    @cached_property
    def scores(self) -> DataFrame:
        """The segments with the model's `score`, thresholds and `severity`."""
        if self.model.is_fitted:
            return store(self.model.predict(self.features), "graded-segments")
        return self.model.fit_predict(self.features, self.input.sizes)

    @cached_property
    def shapes(self) -> DataFrame:
        """The cycles with their shape score, thresholds and severity."""
        return store(detect_shape(self.signal, self.settings), "graded-shapes")

    @cached_property
    def summary(self) -> DataFrame:
        """The model's results aggregated per cycle."""
        return fusion.summarize_cycles(self.scores, self.settings)

    @cached_property
    def _flags(self) -> DataFrame:
        return store(
            fusion.aggregate_segment_flags(self.signal.rows, self.settings),
            "segment-flags",
        )

    def _grade_side_by_side(self) -> None:
        run_concurrently(
            self.signal.rows.sparkSession,
            lambda: self.scores,
            lambda: self.shapes,
            lambda: self._flags,
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """`summary` with the other detectors' votes and `fused_severity`."""
        self._grade_side_by_side()
        return store(
            fusion.fuse_verdicts(self._flags, self.shapes, self.summary, self.settings),
            "verdicts",
        )

    @cached_property
    def risk_signal(self) -> Ordered:
        """`risk` as an `Ordered` signal, for chaining operators."""
        self._grade_side_by_side()
        return fusion.fuse_risk(
            self.signal, self.shapes, self.scores, self.settings, self._flags
        )

    @property
    def risk(self) -> DataFrame:
        """`readings` with their raw and smoothed risk scores."""
        return self.risk_signal.frame

    @cached_property
    def tuned_drift(self) -> DataFrame:
        """The `tune_drift` results for the cycles in `summary`. Drift statistics are recomputed if not retained."""
        has_drift_stats = {"ewma", "cusum_pos"} <= set(self.signal.columns)
        signal = (
            self.signal if has_drift_stats else detect_drift(self.signal, self.settings)
        )
        return tune_drift(signal, self.summary, self.settings)

    @cached_property
    def cycle_events(self) -> DataFrame:
        self._grade_side_by_side()
        return events.cycle_events(
            self._flags, self.shapes, self.summary, settings=self.settings
        )

    @cached_property
    def events(self) -> DataFrame:
        return events.reading_events(self.readings, self.settings).unionByName(
            self.cycle_events
        )

    @cached_property
    def report(self) -> DataFrame:
        return reports.anomaly_report(self.verdicts, self.settings)

    @cached_property
    def closing_counts(self) -> DataFrame:
        """Summary counts for the run, with one row per input series."""
        verdicts = self.verdicts
        counts = reports.closing_counts(
            self._flags, self.shapes, self.features, verdicts
        )
        return fill_missing_series(
            counts, self.audit["reading_audit"] if self._audited else self.input.rows
        )
