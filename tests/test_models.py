"""Tests for isolation forests, pluggable models, shape clustering and the fault classifier."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclewatch import DEFAULTS, IsolationForest
from cyclewatch.functions import curves
from cyclewatch.models import forest, trees
from cyclewatch.models.base import NotFittedError
from cyclewatch.models.classifier import predict_faults
from cyclewatch.models.clusters import cluster_shapes
from cyclewatch.models.distance import CentroidDistance
from cyclewatch.models.scaling import FeatureScaler
from cyclewatch.ordering import MAX_GROUP_ROWS
from cyclewatch.queries import models as analyses
from tests.support import assert_same_rows, collect_columns, stated_in_sql

FEATURES = list(DEFAULTS.model.features)
KEYS = ["series_id", "cycle_segment_id"]


def _segments(spark, **features_by_motor: np.ndarray):
    motor_pdfs = [
        pd.DataFrame(points, columns=FEATURES).assign(
            series_id=name, cycle_segment_id=range(len(points))
        )
        for name, points in features_by_motor.items()
    ]
    return spark.createDataFrame(pd.concat(motor_pdfs))


def _generate_normal_samples(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(count, len(FEATURES)))


def _compute_reference_scores(
    train_points: np.ndarray, points: np.ndarray, tree_count: int = 600
) -> np.ndarray:
    """Score points with the recursive algorithm from the Isolation Forest paper, using an independent RNG."""
    rng = np.random.default_rng(9)
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def average_path_length(n: int) -> float:
        return (
            2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        non_constant_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(non_constant_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(non_constant_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_path_lengths(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(tree_count):
        accumulate_path_lengths(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return -(2 ** (-path_lengths / tree_count / average_path_length(sample_size)))


@pytest.mark.parametrize("count", [2, 3, 40, 700])
def test_tree_scores_match_reference_implementation(count):
    train_points = _generate_normal_samples(count) ** 3
    train_points[:, :3] = train_points[:, :3] > 1
    points = np.concatenate([train_points, _generate_normal_samples(20, seed=1) * 3])
    samples = trees.draw_samples(count, 2_000, 256, seed=1)
    assert all(len(set(sample)) == min(256, count) for sample in samples)
    split_params = trees.draw_split_params(
        np.random.default_rng(1), *samples.shape, train_points.shape[1]
    )
    fitted_trees, _ = trees.grow(train_points, samples, split_params)
    scores = trees.isolation_scores(fitted_trees, points, samples.shape[1])
    np.testing.assert_allclose(
        scores, _compute_reference_scores(train_points, points), atol=0.03
    )


def test_injected_outliers_are_critical(spark):
    points = np.concatenate(
        [_generate_normal_samples(1_000), _generate_normal_samples(10, seed=1) * 30]
    )
    scores = collect_columns(
        IsolationForest().fit_predict(_segments(spark, motor=points)),
        "cycle_segment_id",
    )
    assert scores["severity"][1_000:] == ["critical"] * 10
    assert sum(score < 0 for score in scores["score"]) == 11
    assert pd.Series(scores["severity"]).value_counts().to_dict() == {
        "critical": 101,
        "warn": 404,
    }


def test_forest_handles_single_segment_and_constant_motors(spark):
    segments_df = _segments(
        spark,
        single=_generate_normal_samples(1),
        same=np.ones((9, 8)),
        usual=_generate_normal_samples(300),
    )
    model = IsolationForest()
    scores_df = model.fit_predict(segments_df).where("series_id != 'usual'")
    assert scores_df.select("score", "severity").distinct().collect() == [
        (0, "critical")
    ]

    tree_stats = model.describe_trees().toPandas()
    tree_counts = tree_stats.groupby(["series_id", "n_samples"]).size().to_dict()
    assert tree_counts == {("same", 9): 200, ("single", 1): 200, ("usual", 256): 200}
    assert set(tree_stats[tree_stats["series_id"] != "usual"]["n_nodes"]) == {1}
    assert tree_stats["depth"].max() == 8
    assert (
        tree_stats["n_leaves"]
        .between(tree_stats["depth"] + 1, 2 ** tree_stats["depth"])
        .all()
    )


@pytest.mark.parametrize("model_class", [IsolationForest, forest.FleetIsolationForest])
def test_scores_are_independent_of_partitioning(spark, monkeypatch, model_class):
    settings = DEFAULTS.updated({"model": {"trees": 10, "sample_size": 16}})
    expected_df = model_class(settings).fit_predict(
        _segments(
            spark, a=_generate_normal_samples(100), b=_generate_normal_samples(50, 1)
        )
    )

    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 30)
    monkeypatch.setattr(forest, "_ROWS_PER_SCORING_TASK", 20)
    reordered_df = _segments(
        session, b=_generate_normal_samples(50, 1), a=_generate_normal_samples(100)
    ).orderBy("mean")
    assert_same_rows(
        model_class(settings).fit_predict(reordered_df).select(*expected_df.columns),
        expected_df,
    )


def test_motor_scores_are_unaffected_by_another_oversized_motor(spark):
    settings = DEFAULTS.updated({"model": {"trees": 10, "sample_size": 16}})
    single_motor_df = IsolationForest(settings).fit_predict(
        _segments(spark, a=_generate_normal_samples(100))
    )
    multi_motor_df = IsolationForest(settings).fit_predict(
        _segments(
            spark, a=_generate_normal_samples(100), b=_generate_normal_samples(900, 1)
        )
    )
    assert multi_motor_df.where("score IS NOT NULL").count() == 1_000
    assert_same_rows(multi_motor_df.where("series_id = 'a'"), single_motor_df)


def test_model_save_load_round_trip_preserves_scores(spark, tmp_path):
    train_df = _segments(spark, a=_generate_normal_samples(80))
    model = IsolationForest(DEFAULTS.updated({"model": {"trees": 50}}))
    expected_df = model.fit_predict(train_df)
    model.save(str(tmp_path))

    loaded_model = IsolationForest.load(spark, str(tmp_path))
    assert loaded_model.settings == model.settings
    predictions_df = loaded_model.predict(
        train_df.unionByName(_segments(spark, unseen=_generate_normal_samples(2)))
    )
    assert_same_rows(
        predictions_df.where("series_id = 'a'").select(*expected_df.columns),
        expected_df,
    )
    assert (
        predictions_df.where("series_id = 'unseen'")
        .select("score", "severity")
        .collect()
        == [(None, None)] * 2
    )


@pytest.mark.parametrize("model", [IsolationForest(), CentroidDistance()])
def test_unfitted_model_raises_not_fitted_error(spark, model):
    for method in (model.score, model.predict):
        with pytest.raises(NotFittedError):
            method(_segments(spark, a=_generate_normal_samples(3)))


def test_scaler_imputes_missing_values_and_zeroes_constant_features(spark):
    rows = [
        ("m", 0, 1.0, 0.1, None),
        ("m", 1, math.nan, 0.1, None),
        ("m", 2, 3.0, 0.3 - 0.2, None),
    ]
    df = spark.createDataFrame(
        rows, "series_id string, seq int, a double, b double, c double"
    )
    scaled = collect_columns(FeatureScaler.fit(df, "abc").transform(df))
    assert scaled["a"] == pytest.approx([-math.sqrt(1.5), 0, math.sqrt(1.5)])
    assert scaled["b"] == scaled["c"] == [0, 0, 0]


def test_per_motor_forest_scores_match_reference_and_profile(spark, sample_tables):
    scores = analyses.iforest_scores(spark, sample_tables).toPandas()
    scored = scores.merge(
        stated_in_sql("model_inputs", sample_tables).to_pandas(), on=KEYS, how="outer"
    )
    assert scored["if_score"].notna().all()
    for _, motor in scored[
        scored["series_id"].isin(scored["series_id"].value_counts().index[:2])
    ].groupby("series_id"):
        reference_scores = _compute_reference_scores(
            motor[FEATURES].to_numpy(), motor[FEATURES].to_numpy()
        )
        np.testing.assert_allclose(
            motor["if_score"],
            reference_scores - np.quantile(reference_scores, 0.01),
            atol=0.06,
        )

    profile = (
        analyses.iforest_profile(spark, sample_tables)
        .toPandas()
        .set_index("series_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        profile["warn_thr"], scores.groupby("series_id")["if_score"].median(), atol=1e-9
    )
    assert (
        profile[["n_critical", "n_warn", "n_normal"]].sum(axis=1)
        == scores.groupby("series_id").size()
    ).all()


def test_forest_is_fitted_for_every_motor_with_segments(spark, odd_tables):
    tree_stats = analyses.iforest_fit(spark, odd_tables).toPandas()
    segment_counts = (
        stated_in_sql("model_inputs", odd_tables)
        .to_pandas()
        .groupby("series_id")
        .size()
    )
    tree_counts = (
        tree_stats.groupby(["series_id", "n_segments"])["tree_id"].nunique().to_dict()
    )
    assert tree_counts == dict.fromkeys(segment_counts.items(), 200)


def test_fleet_forest_scores_match_reference_implementation(spark, sample_tables):
    inputs = stated_in_sql("model_inputs", sample_tables).to_pandas()
    scored = (
        analyses.fleet_iforest(spark, sample_tables)
        .toPandas()
        .merge(inputs, on=KEYS, how="outer")
    )
    reference_scores = _compute_reference_scores(
        scored[FEATURES].to_numpy(), scored[FEATURES].to_numpy()
    )
    np.testing.assert_allclose(
        scored["if_score"],
        reference_scores - np.quantile(reference_scores, 0.01),
        atol=0.06,
    )
    assert (scored["if_severity"] == "critical").mean() == pytest.approx(0.1, abs=0.005)


def test_shape_clustering_converges(spark, sample_tables):
    result_df = analyses.cycle_shape_clusters(spark, sample_tables)
    clusters = result_df.toPandas().sort_values(["series_id", "cycle_counter"])
    points = stated_in_sql("normalize_cycles", sample_tables).to_pandas()
    points = points.sort_values(["series_id", "cycle_counter", "pos"])
    shapes = curves.standardize(points["y"].to_numpy().reshape(-1, 100))
    labels = clusters["cluster_id"].to_numpy()

    assert set(labels) == set(range(8))
    centroids = np.stack([shapes[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    np.testing.assert_allclose(
        clusters["distance"], distances[np.arange(len(labels)), labels], atol=1e-7
    )
    assert (clusters["cluster_size"] == np.bincount(labels)[labels]).all()
    for num_partitions in (4, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        assert_same_rows(
            analyses.cycle_shape_clusters(session, sample_tables), result_df
        )


def test_few_distinct_shapes_form_separate_clusters(spark):
    points = [[1.0, 1.0], [5.0, 5.0], [0.0, 1.0], [0.0, 1.0], [1.0, 0.0]]
    clusters = collect_columns(
        cluster_shapes(spark.createDataFrame(enumerate(points), ["seq", "points"]))
    )
    assert (clusters["cluster_id"], clusters["cluster_size"]) == (
        [1, 1, 0, 0, 2],
        [2, 2, 2, 2, 1],
    )
    assert clusters["distance"] == pytest.approx([0] * 5)


def test_classifier_trains_only_on_inspections_before_cutoff(spark):
    points = _generate_normal_samples(900)
    is_faulty = (
        points[:, 0] - points[:, 3] + np.random.default_rng(5).normal(0, 0.5, 900) > 0.5
    )
    segments_df = _segments(spark, motor=points).withColumn(
        "cycle_counter", F.col("cycle_segment_id")
    )
    rows = [
        (i, "motor", i, datetime(2023 + i // 400, 6, 1), bool(is_faulty[i]))
        for i in range(800)
    ]
    schema = "inspection_id bigint, series_id string, cycle_counter bigint, inspected_at timestamp_ntz, faulty boolean"
    inspections_df = spark.createDataFrame(rows, schema)

    def predict(labels_df):
        return collect_columns(
            predict_faults(segments_df, labels_df, datetime(2024, 1, 1)),
            "cycle_counter",
        )

    result = predict(inspections_df)
    assert result["split"] == ["train"] * 400 + ["test"] * 400 + ["unlabelled"] * 100
    holdout_scores = np.array(result["fault_probability"][400:])
    holdout_labels = is_faulty[400:]
    assert (
        holdout_scores[holdout_labels][:, None] > holdout_scores[~holdout_labels]
    ).mean() > 0.9

    flipped_test_labels_df = inspections_df.withColumn(
        "faulty", F.col("faulty") != (F.col("inspection_id") >= 400)
    )
    assert predict(flipped_test_labels_df)["fault_probability"] == pytest.approx(
        result["fault_probability"]
    )
    assert len(set(predict(inspections_df.where("faulty"))["fault_probability"])) == 1


def test_classifier_auc_is_comparable_to_reference_logistic_regression(
    spark, sample_tables
):
    keys = ["series_id", "cycle_counter"]
    result = analyses.fault_classifier(spark, sample_tables).toPandas().set_index(keys)
    features = stated_in_sql("model_inputs", sample_tables).to_pandas()
    cycles = (
        stated_in_sql("segment_features", sample_tables)
        .select([*keys, "cycle_segment_id"])
        .to_pandas()
    )
    cycle_means = (
        features.merge(cycles).drop(columns="cycle_segment_id").groupby(keys).mean()
    )
    design_matrix = cycle_means.assign(one=1.0).loc[result.index].to_numpy()
    is_faulty = result["faulty"].eq(True).to_numpy()
    is_train, is_test = (
        result["split"].eq(split).to_numpy() for split in ("train", "test")
    )
    assert len(result) == len(cycle_means)

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(5_000):
        weights += (
            0.3
            * (
                is_faulty[is_train]
                - 1 / (1 + np.exp(-design_matrix[is_train] @ weights))
            )
            @ design_matrix[is_train]
            / is_train.sum()
        )

    def compute_auc(scores: np.ndarray) -> float:
        return (
            scores[is_test & is_faulty][:, None] > scores[is_test & ~is_faulty]
        ).mean()

    assert (
        compute_auc(result["fault_probability"].to_numpy())
        >= compute_auc(design_matrix @ weights) - 0.05
    )
