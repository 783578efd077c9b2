"""Streaming jobs on complete segments. A segment closes when its motor's next one begins, never on a timeout.

An open segment can be arbitrarily long, so its readings are buffered in a `PendingRowsTable`. The state carried
between batches holds only its number and the batch in which it began. When it closes, its readings are loaded
and passed to the regular batch operators with the rest of the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.models.base import AnomalyModel
from cyclewatch.operators.features import segment_features
from cyclewatch.operators.prepare import counter_column
from cyclewatch.operators.shape import normalize_cycles, score_shapes
from cyclewatch.ordering import Ordered
from cyclewatch.schema import CURRENT, SEGMENT, SERIES, TIME
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.streaming.sinks import (
    BatchStateTable,
    LiveJob,
    PendingRowsTable,
    per_batch_job,
)
from cyclewatch.streaming.tracking import Tracker
from cyclewatch.workspace import store

_OPEN = "segment_is_open"
_CAME = "came_with_batch"
SEGMENT_KEYS = [SERIES, SEGMENT]


def _last_segments(
    incoming: DataFrame, state: BatchStateTable, batch_id: int
) -> DataFrame:
    """Save and return each motor's open segment and the one open before this batch, with their starting batch IDs."""
    latest = incoming.groupBy(SERIES, _CAME).agg(
        F.max(SEGMENT).alias(SEGMENT), F.lit(True).alias(_OPEN)
    )
    combined = latest.unionByName(state.received_by(batch_id, latest.schema)).where(
        _OPEN
    )
    segment_starts = (
        combined.repartition(SERIES)
        .groupBy(*SEGMENT_KEYS)
        .agg(F.min(_CAME).alias(_CAME))
    )
    is_open = F.col(SEGMENT) == F.max(SEGMENT).over(Window.partitionBy(SERIES))
    return state.hand_on(segment_starts.withColumn(_OPEN, is_open), batch_id)


def make_closed_segment_extractor(
    readings: DataFrame,
    folder: str,
    settings: Settings,
    extra_columns: Sequence[str] = (),
) -> Callable[[DataFrame, int], Ordered]:
    """Return a function that extracts all readings of the segments closed by a batch, grouped by segment."""
    tracker = Tracker(
        readings,
        folder,
        [TIME, counter_column(settings), CURRENT, SEGMENT, *extra_columns],
        settings,
    )
    state = BatchStateTable(readings.sparkSession, f"{folder}/last_segments")
    pending = PendingRowsTable(readings.sparkSession, f"{folder}/open_readings")

    def extract_closed(batch: DataFrame, batch_id: int) -> Ordered:
        incoming = tracker.advance(batch, batch_id).withColumn(
            _CAME, F.lit(batch_id).cast("long")
        )
        last_segments = _last_segments(incoming, state, batch_id)
        is_open = F.col(_OPEN)
        arrival_batch = F.col(_CAME)
        rewrite_from = pending.first_in(batch_id)
        (oldest_batch,) = (
            last_segments.where(~is_open)
            .agg(F.least(F.min(arrival_batch), F.lit(rewrite_from)))
            .first()
        )

        df = incoming.unionByName(
            pending.since(oldest_batch, batch_id, incoming.schema)
        )
        segments = Ordered.of(df, SEGMENT_KEYS).attach(
            last_segments.drop(_CAME), SEGMENT_KEYS
        )
        pending.write(
            segments.frame.where(is_open & (arrival_batch >= rewrite_from)).select(
                *df.columns
            ),
            batch_id,
        )
        # A segment missing from `last_segments` is either entirely within this batch or was closed by an earlier one.
        return segments.where(F.coalesce(~is_open, arrival_batch == batch_id)).drop(
            _OPEN, _CAME
        )

    return extract_closed


def closed_segment_job(
    readings: DataFrame,
    folder: str,
    process: Callable[[Ordered, int], DataFrame],
    settings: Settings = DEFAULTS,
    extra_columns: Sequence[str] = (),
) -> LiveJob:
    """Append `process(closed, batch_id)` to the job's table, which is created by the first batch.

    `closed` holds the readings of the segments closed by the batch, grouped by segment.
    """
    extract_closed = make_closed_segment_extractor(
        readings, folder, settings, extra_columns
    )
    return per_batch_job(
        readings,
        folder,
        lambda batch, batch_id: process(extract_closed(batch, batch_id), batch_id),
    )


def feature_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Append the features of each segment as soon as it closes."""
    return closed_segment_job(
        readings, folder, lambda closed, _: segment_features(closed, settings), settings
    )


def scoring_job(
    readings: DataFrame, folder: str, model: AnomalyModel, only: Column | None = None
) -> LiveJob:
    """Append each closed segment with its score and severity from a fitted model. The model is never retrained.

    `only` is a filter on the features, for example to exclude segments from the training period.
    """

    def score(closed: Ordered, _: int) -> DataFrame:
        features = segment_features(closed, model.settings)
        return model.predict(
            store(features if only is None else features.where(only), "features")
        )

    return closed_segment_job(readings, folder, score, model.settings)


def _union_recent_history(
    new_df: DataFrame, history: BatchStateTable, batch_id: int, n_segments: int
) -> DataFrame:
    """Save and return `new_df`, flagged `is_new`, plus each motor's latest `n_segments` rows from earlier batches."""
    new_df = new_df.withColumn("is_new", F.lit(True))
    row_num = F.row_number().over(Window.partitionBy(SERIES).orderBy(F.desc(SEGMENT)))
    recent = (
        history.received_by(batch_id, new_df.schema)
        .withColumn("age", row_num)
        .where(F.col("age") <= n_segments)
    )
    return history.hand_on(
        new_df.unionByName(recent.drop("age").withColumn("is_new", F.lit(False))),
        batch_id,
    )


def make_shape_scorer(
    readings: DataFrame, folder: str, settings: Settings
) -> Callable[[Ordered, int], DataFrame]:
    """Return a function that scores the shapes of a batch's closed segments against preceding segments."""
    segment_settings = replace(settings, cycle_column=SEGMENT)
    history = BatchStateTable(readings.sparkSession, f"{folder}/recent_shapes")

    def score(closed: Ordered, batch_id: int) -> DataFrame:
        resampled = normalize_cycles(
            closed, segment_settings, constant_columns=[counter_column(settings)]
        )
        recent = _union_recent_history(
            resampled, history, batch_id, settings.shape.template_window_cycles - 1
        )
        return score_shapes(recent, segment_settings).where("is_new").drop("is_new")

    return score


def shape_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Append each closed segment's correlation (`shape_corr`) with a template of its motor's latest segments."""
    return closed_segment_job(
        readings, folder, make_shape_scorer(readings, folder, settings), settings
    )
