"""Plant settings and helpers shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import null_to_false, timestamp_ntz_literal
from cyclewatch.models.distance import CentroidDistance
from cyclewatch.models.forest import IsolationForest
from cyclewatch.operators.features import segment_features
from cyclewatch.operators.prepare import prepare_readings
from cyclewatch.ordering import GroupSizes, Ordered
from cyclewatch.plans.run import DetectionRun
from cyclewatch.schema import CURRENT, CYCLE, SEQ, SERIES, TIME
from cyclewatch.settings import Settings, SpikeSettings
from cyclewatch.sources.tables import read_table
from cyclewatch.workspace import new_folder, store

# The default z-score threshold of 5 cannot be reached in a window of 20 readings.
PLANT = Settings(spike=SpikeSettings(z_threshold=2.5))

# Train/test cutoff: models evaluated on later data are trained on data before this timestamp.
HISTORY_CUTOFF = datetime(2024, 1, 1)

# Maps generic model output columns to their Isolation Forest names.
FOREST_COLUMN_NAMES = {"score": "if_score", "severity": "if_severity"}


def plant_signal(spark: SparkSession, folder: str, *extra_columns: str) -> Ordered:
    """Load the readings, selecting only the detector input columns and `extra_columns`."""
    return Ordered.of(
        read_table(spark, folder, "readings").select(
            SEQ, SERIES, TIME, *extra_columns, CYCLE, CURRENT
        )
    )


def plant_features(spark: SparkSession, folder: str) -> tuple[DataFrame, GroupSizes]:
    """Return the materialized segment features and an upper bound on the segment count per motor."""
    signal = plant_signal(spark, folder)
    return (
        store(segment_features(prepare_readings(signal, PLANT), PLANT), "features"),
        signal.sizes,
    )


def is_history() -> Column:
    """Return a predicate for segments that started before `HISTORY_CUTOFF` (false if the start time is null)."""
    return null_to_false(F.col("start_time") < timestamp_ntz_literal(HISTORY_CUTOFF))


def fit_forest_on_history(
    features: DataFrame, size_bounds: GroupSizes
) -> IsolationForest:
    """Train Isolation Forests on historical segments, save them, and reload them as a downstream job would."""
    model_path = new_folder(features.sparkSession, "forest")
    IsolationForest(PLANT).fit(features.where(is_history()), size_bounds).save(
        model_path
    )
    return IsolationForest.load(features.sparkSession, model_path)


def forest_run(spark: SparkSession, folder: str, *extra_columns: str) -> DetectionRun:
    """Create a full detection run with one Isolation Forest per motor."""
    return DetectionRun(
        plant_signal(spark, folder, *extra_columns), PLANT, statistics=()
    )


def distance_run(
    spark: SparkSession,
    folder: str,
    *extra_columns: str,
    statistics: Sequence[str] = (),
) -> DetectionRun:
    """Create a full detection run with the deterministic `CentroidDistance` model instead of Isolation Forest."""
    return DetectionRun(
        plant_signal(spark, folder, *extra_columns),
        PLANT,
        CentroidDistance(PLANT),
        statistics,
    )
