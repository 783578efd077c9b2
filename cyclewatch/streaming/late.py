"""Streaming spike and drift detection that handles late and duplicate readings.

The job's table holds every deduplicated reading with its results. Each batch drops readings already stored,
then reruns the detectors over row ranges ("stretches"): each new reading, the few stored readings it depends
on, and the later ones it may affect. A stretch has converged once it extends past the affected windows and
cycle, and the change in the smoothed baseline has decayed below rounding error. Motors with an unconverged
stretch are retried with longer stretches. Only the buckets around a reading are read, regardless of its age.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import null_to_false, is_finite
from cyclewatch.operators.prepare import (
    RESUME_STATE,
    RESUME_STATE_TYPES,
    counter_column,
)
from cyclewatch.ordering import (
    POSITION,
    GroupSizes,
    Ordered,
    measure_groups,
    running_max,
    running_sum,
)
from cyclewatch.schema import CURRENT, SEQ, SERIES, TIME, require_columns
from cyclewatch.session import fixed_partitions
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.streaming.buckets import BucketTable
from cyclewatch.streaming.detection import DRIFT_COLUMNS, SPIKE_COLUMNS
from cyclewatch.streaming.index import BUCKET
from cyclewatch.streaming.sinks import BatchTable, LiveJob, SnapshotTable, live_job
from cyclewatch.streaming.tracking import LiveDetectors
from cyclewatch.workspace import run_concurrently, store

ARRIVAL = "arrival_no"

_KEYS, _SPAN = [SERIES, SEQ], [SERIES, "span"]
_RESULT_TYPES = {
    **dict.fromkeys(["inrush_mask", "spike_flag", "drift_flag"], "boolean"),
    **dict.fromkeys(["z", "cusum_pos"], "double"),
    **RESUME_STATE_TYPES,
}

# A late reading's effect on the smoothed baseline decays but never reaches zero. Below this it is rounding noise.
_FLOAT_TOLERANCE = 1e-12

# Initial stretches are long enough for a change of this many amperes to decay. Each retry multiplies the
# bucket radius by the growth factor and the stretch length by its square.
_EXPECTED_CHANGE = 1e3
_GROWTH_FACTOR = 4

# Trimming spans to stretches only pays off when there are more than this many rows per new reading.
_TRIM_THRESHOLD = 4

# ID of a stretch that is truncated by the end of its span. All other stretch IDs are at most 0.
_TRUNCATED = 1


def late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-motor counts of deduplicated and late readings for the `late_readings_job` in `folder`."""
    return (
        SnapshotTable(BatchTable(spark, f"{folder}/late_counts"))
        .read()
        .drop("highest_seq")
    )


def _differs_from_stored(*columns: str) -> Column:
    """Return a condition that is true if any of the result `columns` differs from its stored value."""

    def differs(name: str) -> Column:
        new, old = F.col(name), F.col("stored")[name]
        if _RESULT_TYPES[name] != "double":
            return ~new.eqNullSafe(old)
        return ~new.eqNullSafe(old) & ~null_to_false(
            F.abs(new - old) <= _FLOAT_TOLERANCE * F.greatest(F.abs(old), F.lit(1.0))
        )

    return functools.reduce(operator.or_, map(differs, columns))


class LateDataReconciler:
    """Determines which rows of `table` are changed by new readings."""

    def __init__(self, table: BucketTable, settings: Settings) -> None:
        self._table = table
        self._detectors = LiveDetectors(list(_RESULT_TYPES), settings)
        decay_rows = math.log(_FLOAT_TOLERANCE / _EXPECTED_CHANGE) / math.log1p(
            -settings.drift.ewma_alpha
        )
        self._horizon = 2 * self._detectors.reach + math.ceil(decay_rows)

    def recomputed(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the converged stretches around the bucketed, finite readings in `new_df`, with a `changed` flag."""
        converged, radius = [], 1
        while True:
            scored = self._judged(new_df, radius, batch_id)
            unconverged = store(self._unsettled(scored), "unsettled")
            if unconverged.isEmpty():
                return functools.reduce(DataFrame.unionByName, [*converged, scored])
            converged.append(scored.join(unconverged, SERIES, "left_anti"))
            new_df = store(new_df.join(unconverged, SERIES, "left_semi"), "retried")
            radius = radius * _GROWTH_FACTOR

    def _judged(self, new_df: DataFrame, radius: int, batch_id: int) -> DataFrame:
        spans = self._table.around(new_df, radius, batch_id)
        stored = self._table.fetch(spans, batch_id).where(is_finite(F.col(CURRENT)))
        results = {
            "stored": F.struct(*_RESULT_TYPES),
            RESUME_STATE: self._detectors.state(stored.columns),
        }
        combined = (
            stored.withColumns(results)
            .drop(*_RESULT_TYPES)
            .unionByName(new_df, allowMissingColumns=True)
        )
        span_rows = store(combined.join(spans, [SERIES, BUCKET]), "spans")
        # The three buckets around one reading hold too few rows to be worth splitting into blocks.
        sizes = measure_groups(span_rows, _SPAN)
        sizes = sizes._replace(limit=max(sizes.limit, 3 * self._table.max_rows))
        if sizes.total <= _TRIM_THRESHOLD * new_df.count():
            stretches = self._whole_spans(span_rows, sizes)
        else:
            stretches = self._trimmed_spans(span_rows, sizes, radius**2 * self._horizon)
        scored = self._detectors.judge(
            stretches, n_new=running_sum(F.isnull("stored").cast("long"))
        ).rows
        follows_new = F.col("n_new") > 0
        status_columns = [
            F.col(POSITION).alias("at"),
            (~follows_new).alias("is_context"),
            (follows_new & _differs_from_stored(*_RESULT_TYPES)).alias("changed"),
            (follows_new & _differs_from_stored(*RESUME_STATE_TYPES)).alias(
                "hands_on_change"
            ),
        ]
        base_columns = dict.fromkeys(
            [*self._table.schema.names, *spans.columns, "stretch"]
        )
        return store(scored.select(*base_columns, *status_columns), "judged")

    def _whole_spans(self, spans: DataFrame, sizes: GroupSizes) -> Ordered:
        """Treat each span as one `stretch`, resuming from its first row's state unless the series starts there."""
        starts = (
            spans.where("NOT opens_group")
            .groupBy(*_SPAN)
            .agg(F.min(SEQ).alias(SEQ), F.lit(True).alias("resumes"))
        )
        marked = spans.join(store(starts, "firsts"), [*_SPAN, SEQ], "left")
        columns = {
            RESUME_STATE: F.when(F.col("resumes"), F.col(RESUME_STATE)),
            "stretch": F.lit(_TRUNCATED).cast("long"),
        }
        return Ordered.of(marked.withColumns(columns), _SPAN, bound=sizes)

    def _trimmed_spans(
        self, spans: DataFrame, sizes: GroupSizes, horizon: int
    ) -> Ordered:
        """Keep rows within the detectors' lookback before a new row or `horizon` after it, grouped by `stretch`."""
        is_new = F.isnull("stored")
        lookback = self._detectors.reach
        pos = F.col(POSITION)
        reverse_pos = F.col("back")
        forward = (
            Ordered.of(spans, _SPAN, bound=sizes).numbered().stored_if_cut("numbered")
        )
        forward = forward.scan({"last_new": running_max(F.when(is_new, pos))})
        forward = forward.with_columns(
            {"since": pos - F.col("last_new"), "back": -pos}
        ).stored_if_cut("forward")
        backward = Ordered.of(forward.frame, _SPAN, ["back"], forward.sizes)
        backward = backward.scan(
            {"next_new": running_max(F.when(is_new, reverse_pos))}
        ).stored_if_cut("backward")

        rows_until_new = reverse_pos - F.col("next_new")
        in_horizon = null_to_false(F.col("since") <= horizon)
        in_lookback = null_to_false(rows_until_new <= lookback)
        marked = backward.scan(
            {
                "stretch": running_max(
                    F.when((F.col("since") == horizon) & ~in_lookback, reverse_pos)
                )
            }
        )
        state = F.when((rows_until_new == lookback) & ~in_horizon, F.col(RESUME_STATE))
        with_state = marked.with_columns(
            {RESUME_STATE: state, "stretch": F.coalesce("stretch", F.lit(_TRUNCATED))}
        )
        trimmed = (
            with_state.where(in_horizon | in_lookback).stored_if_cut("stretches").frame
        )
        return Ordered.of(trimmed, [*_SPAN, "stretch"], bound=forward.sizes)

    def _unsettled(self, scored: DataFrame) -> DataFrame:
        """Return the motors with a stretch that lacks lookback context or whose last rows still propagate a change."""
        lookback = self._detectors.reach
        lacks_context = ~F.col("opens_group") & (F.count_if("is_context") < lookback)
        ends_series = F.col("closes_group") & (F.col("stretch") == _TRUNCATED)
        propagates = ~ends_series & (
            F.max(F.when(F.col("hands_on_change"), F.col("at")))
            > F.max("at") - lookback
        )
        grouped = scored.groupBy(*_SPAN, "stretch", "opens_group", "closes_group")
        return (
            grouped.agg((lacks_context | propagates).alias("unsettled"))
            .where("unsettled")
            .select(SERIES)
            .distinct()
        )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    aggregations = {"n_readings": F.sum, "n_late": F.sum, "highest_seq": F.max}
    return counts.groupBy(SERIES).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def _to_count_rows(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(
        SERIES, "1L AS n_readings", "bigint(late) AS n_late", f"{SEQ} AS highest_seq"
    )


def late_readings_job(
    feed: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain the results that the spike and drift jobs would produce if `feed` arrived in `seq` order.

    Readings are deduplicated by motor and `seq`, keeping the first by `arrival_no` even if its current is missing.
    A reading is `late` if a higher `seq` arrived earlier for the same motor. There is no limit on lateness,
    and the job never waits for gaps in `seq` to be filled.
    """
    spark = feed.sparkSession
    input_columns = [*_KEYS, ARRIVAL, TIME, counter_column(settings), CURRENT]
    require_columns(feed.columns, input_columns, "Correcting late readings")
    null_results = {
        name: F.lit(None).cast(dtype)
        for name, dtype in {"late": "boolean", **_RESULT_TYPES}.items()
    }
    template_df = feed.select(*input_columns).withColumns(null_results)
    table = BucketTable(spark, f"{folder}/table", _KEYS, template_df.schema)
    counts = SnapshotTable(
        BatchTable(spark, f"{folder}/late_counts", _to_count_rows(template_df).schema)
    )
    reconciler = LateDataReconciler(table, settings)

    def deduplicate_and_flag_late(batch: DataFrame, batch_id: int) -> DataFrame:
        row_num = (
            F.row_number()
            .over(Window.partitionBy(*_KEYS).orderBy(ARRIVAL))
            .alias("delivery")
        )
        # Without this, Spark would first sort each input split in full to drop duplicates before the shuffle.
        repartitioned = batch.select(*input_columns).repartition(
            fixed_partitions(batch.sparkSession), *_KEYS
        )
        deduplicated = table.locate(
            repartitioned.select("*", row_num).where("delivery = 1").drop("delivery"),
            batch_id,
        )
        new_df = store(
            deduplicated.join(table.fetch(deduplicated, batch_id), _KEYS, "left_anti"),
            "fresh",
        )
        by_arrival = Ordered.of(new_df, order=[ARRIVAL]).attach(
            counts.before(batch_id), [SERIES]
        )
        with_max_seq = by_arrival.scan({"highest": running_max(F.col(SEQ))}).rows
        is_late = F.col(SEQ) < F.greatest("highest", "highest_seq")
        return store(
            with_max_seq.select(*new_df.columns, is_late.alias("late")), "late"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_and_flag_late(batch, batch_id)
        has_current = is_finite(F.col(CURRENT))
        recomputed, _ = run_concurrently(
            spark,
            lambda: reconciler.recomputed(new_df.where(has_current), batch_id),
            lambda: counts.replace(
                _aggregate_counts(
                    _to_count_rows(new_df).unionByName(counts.before(batch_id))
                ),
                batch_id,
            ),
        )
        updates = recomputed.where("changed").unionByName(
            new_df.where(~has_current), allowMissingColumns=True
        )
        table.upsert(updates, batch_id)

    def read_results() -> DataFrame:
        finite = table.read().where(is_finite(F.col(CURRENT)))
        return finite.select(*_KEYS, ARRIVAL, "late", *SPIKE_COLUMNS, *DRIFT_COLUMNS)

    return live_job(feed, folder, process_batch, read_results)
