"""Model training and scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import null_to_false, timestamp_ntz_literal
from cyclewatch.models.classifier import predict_faults
from cyclewatch.models.clusters import cluster_shapes
from cyclewatch.models.distance import CentroidDistance, ResidualDeviation
from cyclewatch.models.forest import FleetIsolationForest, IsolationForest
from cyclewatch.models.scaling import FeatureScaler
from cyclewatch.operators.fusion import summarize_cycles
from cyclewatch.operators.reports import score_profile
from cyclewatch.operators.shape import normalize_cycles
from cyclewatch.operators.shift import feature_shift
from cyclewatch.ordering import Ordered
from cyclewatch.plans.detectors import DriftDetector, SpikeDetector
from cyclewatch.plans.pipelines import fit_pipeline, load_pipeline
from cyclewatch.queries.plant import (
    FOREST_COLUMN_NAMES,
    HISTORY_CUTOFF,
    PLANT,
    fit_forest_on_history,
    is_history,
    plant_features,
    plant_signal,
)
from cyclewatch.schema import CURRENT, CYCLE, SEGMENT, SEQ, SERIES, TIME
from cyclewatch.sources.tables import read_table
from cyclewatch.workspace import new_folder


def _scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    features, _ = plant_features(spark, folder)
    return FeatureScaler.fit(features, PLANT.model.features).transform(features)


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight model features for each segment, imputed and standardised per motor."""
    return _scaled_features(spark, folder).select(
        SERIES, SEGMENT, *PLANT.model.features
    )


def iforest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save an Isolation Forest per motor, and return a summary of its trees."""
    model = IsolationForest(PLANT).fit(*plant_features(spark, folder))
    model.save(new_folder(spark, "forest"))
    return model.describe_trees()


def iforest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each segment with its motor's Isolation Forest and assign severity from per-motor percentiles."""
    scores = IsolationForest(PLANT).fit_predict(*plant_features(spark, folder))
    result = scores.select(
        SERIES, SEGMENT, CYCLE, "score", "warn_thr", "crit_thr", "severity"
    )
    return result.withColumnsRenamed(FOREST_COLUMN_NAMES)


def iforest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each motor's Isolation Forest score distribution, thresholds and counts for model validation."""
    features, size_bounds = plant_features(spark, folder)
    profile = score_profile(
        IsolationForest(PLANT).fit_predict(features, size_bounds),
        "score",
        "severity",
        size_bounds,
    )
    stats = ["mean", "std", "min", "crit_thr", "p25", "warn_thr", "p75", "max"]
    return profile.select(
        SERIES,
        F.col("n_values").alias("n_segments"),
        *stats,
        "n_critical",
        "n_warn",
        "n_normal",
    )


def iforest_score_later(spark: SparkSession, folder: str) -> DataFrame:
    """Train on each motor's history, save and reload the model, and score the newer segments."""
    features, size_bounds = plant_features(spark, folder)
    scores = fit_forest_on_history(features, size_bounds).predict(
        features.where(~is_history())
    )
    n_history = F.coalesce("n_training", F.lit(0)).alias("n_history")
    result = scores.select(
        SERIES, SEGMENT, n_history, "score", "warn_thr", "crit_thr", "severity"
    )
    return result.withColumnsRenamed(FOREST_COLUMN_NAMES)


def feature_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's shift from the training data to identify motors whose models need retraining."""
    features, size_bounds = plant_features(spark, folder)
    return feature_shift(features, is_history(), PLANT, size_bounds)


def fleet_iforest(spark: SparkSession, folder: str) -> DataFrame:
    """Score all segments with one fleet-wide Isolation Forest, so scores are comparable across motors."""
    scores = FleetIsolationForest(PLANT).fit_predict(*plant_features(spark, folder))
    return scores.select(SERIES, SEGMENT, "score", "severity").withColumnsRenamed(
        FOREST_COLUMN_NAMES
    )


def cycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate Isolation Forest segment scores to one row per cycle."""
    return summarize_cycles(
        IsolationForest(PLANT).fit_predict(*plant_features(spark, folder)), PLANT
    )


def custom_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return segment scores and severities from a custom model based on distance to the motor's centroid."""
    scores = CentroidDistance(PLANT).fit_predict(*plant_features(spark, folder))
    return scores.select(
        SERIES, SEGMENT, CYCLE, "score", "warn_thr", "crit_thr", "severity"
    )


def cycle_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the cycles of all motors into eight clusters by shape."""
    return cluster_shapes(
        normalize_cycles(plant_signal(spark, folder), PLANT),
        clusters=8,
        seed=PLANT.model.seed,
    )


def fault_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each cycle's fault probability with a classifier trained on historical inspection labels."""
    inspections = read_table(spark, folder, "inspections")
    return predict_faults(
        _scaled_features(spark, folder),
        inspections,
        HISTORY_CUTOFF,
        PLANT.model.features,
    )


def saved_pipeline_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a pipeline of two detectors and a model on history, save and reload it, and score newer readings."""
    readings = read_table(spark, folder, "readings").select(
        SEQ, SERIES, TIME, CYCLE, CURRENT
    )
    is_train = null_to_false(F.col(TIME) < timestamp_ntz_literal(HISTORY_CUTOFF))
    path = new_folder(spark, "pipeline")
    model = ResidualDeviation(PLANT.updated({"model": {"crit_quantile": 0.01}}))
    fit_pipeline(
        Ordered.of(readings.where(is_train)),
        [SpikeDetector(PLANT), DriftDetector(PLANT), model],
        path,
    )
    scored = load_pipeline(spark, path).transform(Ordered.of(readings.where(~is_train)))
    return scored.select(
        SEQ,
        SERIES,
        "spike_flag",
        "resid",
        "n_history",
        "model_score",
        "score_limit",
        "anomalous",
    )
