"""Streaming four-detector verdicts, with models that are updated incrementally as motors age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch.functions.severity import worst_severity
from cyclewatch.models.growing import TREE_SCHEMA, TREE_KEYS, GrowingForest
from cyclewatch.operators.cycles import cycle_keys
from cyclewatch.operators.features import segment_features
from cyclewatch.operators.fusion import (
    SUMMARY_COLUMNS,
    VOTE_COLUMNS,
    fuse_verdicts,
    aggregate_segment_flags,
    summarize_cycles,
)
from cyclewatch.operators.shape import grade_shapes
from cyclewatch.schema import SEGMENT, SERIES
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.streaming.buckets import BucketTable
from cyclewatch.streaming.index import BUCKET
from cyclewatch.streaming.segments import (
    SEGMENT_KEYS,
    make_closed_segment_extractor,
    make_shape_scorer,
)
from cyclewatch.streaming.sinks import LiveJob, live_job
from cyclewatch.workspace import run_concurrently, store

_FINDINGS_SCHEMA = (
    "spike_flag boolean, drift_flag boolean, shape_corr double, has_features boolean"
)
_GRADES_SCHEMA = (
    "n_segments bigint, frac_anomalous_segments double, model_severity string, shape_severity string, "
    "spike_any boolean, drift_any_raw boolean, fused_severity string"
)


class _LiveVerdicts:
    """Maintains three state tables: closed segments, per-motor trees, and per-cycle grades."""

    def __init__(self, readings: DataFrame, folder: str, settings: Settings) -> None:
        self._spark = readings.sparkSession
        self._settings = settings
        self._keys = cycle_keys(settings)
        self._close = make_closed_segment_extractor(
            readings, folder, settings, ["spike_flag", "drift_flag"]
        )
        self._shape_scores = make_shape_scorer(readings, folder, settings)
        template_df = readings.withColumn(SEGMENT, F.lit(None).cast("long"))

        def make_table(
            name: str, keys: list[str], id_columns: list[str], ddl: str
        ) -> BucketTable:
            schema = StructType(
                [
                    *template_df.select(*dict.fromkeys(id_columns)).schema,
                    *StructType.fromDDL(ddl),
                ]
            )
            return BucketTable(self._spark, f"{folder}/{name}", keys, schema)

        segment_ddl = ", ".join(
            [
                _FINDINGS_SCHEMA,
                *(f"`{name}` double" for name in settings.model.features),
            ]
        )
        self._segments = make_table(
            "segments", SEGMENT_KEYS, [*SEGMENT_KEYS, *self._keys], segment_ddl
        )
        self._trees = make_table("trees", TREE_KEYS, [SERIES], TREE_SCHEMA)
        self._grades = make_table("table", self._keys, self._keys, _GRADES_SCHEMA)

    def _closed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        closed_segments = self._close(batch_df, batch_id)
        feature_columns = (
            F.col(name).cast("double") for name in self._settings.model.features
        )
        features = segment_features(closed_segments, self._settings).select(
            *SEGMENT_KEYS, *feature_columns
        )
        shapes = self._shape_scores(closed_segments, batch_id).select(
            *SEGMENT_KEYS, "shape_corr"
        )
        segments = aggregate_segment_flags(closed_segments.rows, self._settings).join(
            shapes, SEGMENT_KEYS, "left"
        )
        segments = segments.join(
            features.withColumn("has_features", F.lit(True)), SEGMENT_KEYS, "left"
        )
        return store(segments.select(*self._segments.schema.names), "closed-segments")

    def _summary(self, trees: DataFrame, segments: DataFrame) -> DataFrame:
        forest = GrowingForest(self._settings).resume(
            trees, segments.where("has_features")
        )
        return summarize_cycles(forest.predict_training(), self._settings)

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        new_segments = self._closed(batch_df, batch_id)
        prev_segments, prev_trees, prev_grades = run_concurrently(
            self._spark,
            *(
                lambda table=table: store(
                    table.fetch(new_segments, batch_id).drop(BUCKET), "of-active-motors"
                )
                for table in (self._segments, self._trees, self._grades)
            ),
        )
        segments = prev_segments.unionByName(new_segments)
        forest = GrowingForest(self._settings)
        new_trees = forest.regrow(
            prev_trees,
            new_segments.where("has_features"),
            segments.where("has_features"),
        )

        def update_grades() -> None:
            summary = self._summary(
                prev_trees.join(new_trees, TREE_KEYS, "left_anti").unionByName(
                    new_trees
                ),
                segments,
            )
            worst_shape = worst_severity(F.col("shape_severity")).alias(
                "shape_severity"
            )
            shapes = (
                grade_shapes(segments, self._settings)
                .groupBy(*self._keys)
                .agg(worst_shape)
            )
            grades = fuse_verdicts(segments, shapes, summary, self._settings).select(
                *prev_grades.columns
            )
            self._grades.upsert(grades.subtract(prev_grades), batch_id)

        run_concurrently(
            self._spark,
            update_grades,
            lambda: self._segments.upsert(new_segments, batch_id),
            lambda: self._trees.upsert(new_trees, batch_id),
        )

    def read(self) -> DataFrame:
        grades = self._grades.read()
        summary = self._summary(self._trees.read(), self._segments.read())
        scores = summary.select(
            *self._keys,
            *(name for name in summary.columns if name not in grades.columns),
        )
        scored_df = grades.join(scores, self._keys, "left")
        return scored_df.select(
            *self._keys, "n_segments", *SUMMARY_COLUMNS, *VOTE_COLUMNS
        )


def verdict_job(
    readings: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveJob:
    """Build a streaming job that maintains a four-detector verdict for each cycle.

    When a motor has newly closed segments, its `GrowingForest` retrains the trees that sample any of them, and its
    score and shape thresholds are recomputed over all its segments. Only cycles whose grades change are upserted.
    Scores shift slightly with every retrained tree, so they are not persisted but computed on read from the stored
    forests. The result depends only on the readings so far, regardless of micro-batch boundaries.
    """
    verdicts = _LiveVerdicts(readings, folder, settings)
    return live_job(readings, folder, verdicts.advance, verdicts.read)
