"""Tests for GrowingForest, an isolation forest whose trees are refitted incrementally."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cyclewatch import DEFAULTS, GrowingForest, IsolationForest
from cyclewatch.models.growing import TREE_KEYS
from tests.support import assert_same_rows, collect_columns

SETTINGS = DEFAULTS.updated(
    {"model": {"features": ["mean", "std", "skew"], "sample_size": 64}}
)
NUM_SEGMENTS = 2_000


@pytest.fixture(scope="module")
def features(spark):
    points = np.random.default_rng(1).normal(size=(NUM_SEGMENTS, 3))
    points[::500] += 8
    points[5::20, 2] = np.nan
    pdf = pd.DataFrame(points * [1e-9, 1, 1e9], columns=SETTINGS.model.features)
    pdf = pdf.assign(series_id="motor", cycle_segment_id=range(NUM_SEGMENTS))
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def test_small_batch_refits_few_trees_and_matches_full_fit(features):
    forest = GrowingForest(SETTINGS)
    is_new = F.col("cycle_segment_id").isin(7, NUM_SEGMENTS - 1)
    initial_trees = forest.regrow(None, features.where(~is_new), features)
    updated_trees = forest.regrow(initial_trees, features.where(is_new), features)
    assert 0 < updated_trees.count() < 30
    assert all(
        {7, NUM_SEGMENTS - 1} & set(sample)
        for sample in collect_columns(updated_trees, "tree_id")["sample"]
    )
    merged_trees = initial_trees.join(
        updated_trees, TREE_KEYS, "left_anti"
    ).unionByName(updated_trees)
    assert collect_columns(merged_trees, "tree_id") == collect_columns(
        forest.fit(features).trees, "tree_id"
    )


def test_samples_are_uniform_and_scores_approximate_isolation_forest(
    spark, features, tmp_path
):
    forest = GrowingForest(SETTINGS)
    scored_df = forest.fit_predict(features)
    samples = np.array(collect_columns(forest.trees, "tree_id")["sample"])
    assert all(len(set(sample)) == 64 for sample in samples)
    assert np.bincount(samples.ravel() * 4 // NUM_SEGMENTS) == pytest.approx(
        [3_200] * 4, rel=0.06
    )

    baseline_df = IsolationForest(SETTINGS).fit_predict(features)
    scores, baseline_scores = (
        np.array(collect_columns(df, "cycle_segment_id")["score"])
        for df in (scored_df, baseline_df)
    )
    assert set(np.argsort(scores)[:4]) == {0, 500, 1_000, 1_500}
    assert np.quantile(np.abs(scores - baseline_scores), 0.99) < 0.06

    forest.save(str(tmp_path))
    loaded_forest = GrowingForest.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_forest.predict(features).select(*scored_df.columns), scored_df
    )
    assert {
        (row.n_segments, row.n_samples)
        for row in loaded_forest.describe_trees().collect()
    } == {(NUM_SEGMENTS, 64)}
