"""An incremental Isolation Forest that retrains only the trees whose sample changed as data is appended.

Each tree uses bottom-k sampling: it takes the segments with the smallest hashes of seed, tree and segment number.
This is uniform sampling without replacement, and it is mergeable: sampling all segments is equivalent to sampling
the previous sample plus the new ones. Among n segments, a new one enters a tree with probability `sample_size` / n.

A tree depends only on its sample. Split thresholds are uniform over a feature's range, so no scaling is needed,
and missing values are imputed with the mean of the tree's own sample. The forest is therefore the same
regardless of how the segments were batched.
"""

from __future__ import annotations

import math
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.scalars import finite_or_null
from cyclewatch.models import trees
from cyclewatch.models.forest import IsolationForest, repartition_across_cores
from cyclewatch.ordering import measure_groups
from cyclewatch.schema import SEGMENT, SERIES, require_columns
from cyclewatch.settings import ModelSettings
from cyclewatch.workspace import store

TREE_KEYS = [SERIES, "tree_id"]
TREE_SCHEMA = (
    "tree_id int, sample array<bigint>, n_samples int, depth int, "
    "node_feature array<smallint>, node_value array<double>, fills array<double>"
)


class GrowingForest(IsolationForest):
    """One forest per motor. `fit` trains it from scratch; `regrow` and `resume` update it incrementally."""

    def _with_vector(self, df: DataFrame) -> DataFrame:
        features = self.settings.model.features
        require_columns(df.columns, [SERIES, SEGMENT, *features], "A growing forest")
        feature_cols = (
            F.coalesce(finite_or_null(F.col(name).cast("double")), F.lit(math.nan))
            for name in features
        )
        return df.withColumn("vector", F.array(*feature_cols))

    def _learn(self, df: DataFrame) -> None:
        self.resume(self.regrow(None, df, df), df)

    def regrow(
        self, previous_trees: DataFrame | None, new_segments: DataFrame, df: DataFrame
    ) -> DataFrame:
        """Return the trees that differ from `previous_trees`. `df` must already include `new_segments`."""
        model = self.settings.model
        samples = store(
            _get_changed_samples(previous_trees, new_segments, model), "samples"
        )
        sampled_keys = samples.select(
            SERIES, F.explode("sample").alias(SEGMENT)
        ).distinct()
        points = self._with_vector(df).join(
            sampled_keys.hint("merge"), [SERIES, SEGMENT], "left_semi"
        )
        return store(
            _grow_trees(samples, points.select(SERIES, SEGMENT, "vector"), model),
            "trees",
        )

    def resume(self, all_trees: DataFrame, df: DataFrame) -> Self:
        """Restore the fitted state from trees that were already trained on `df`."""
        self._start_over(df, measure_groups(df, [SERIES]))
        self.trees, self._training_vectors, self.is_fitted = (
            all_trees,
            self._with_vector(df),
            True,
        )
        return self

    def _with_populations(self) -> DataFrame:
        return self.trees.join(
            self.thresholds.select(SERIES, F.col("n_training").alias("n_segments")),
            SERIES,
        )


def _get_changed_samples(
    previous_trees: DataFrame | None, new_segments: DataFrame, model: ModelSettings
) -> DataFrame:
    """Merge `new_segments` into each tree's `sample` and return only the samples that changed."""

    def build_sort_key(segment: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(model.seed), "tree_id", segment).alias("lot"),
            segment.alias("segment"),
        )

    def take_bottom_k(segments: Column) -> Column:
        return F.slice(
            F.sort_array(F.transform(segments, build_sort_key)), 1, model.sample_size
        )["segment"]

    # Spark applies the rank limit in every task before the shuffle, so even a large motor shuffles few rows.
    all_tree_ids = F.explode(F.sequence(F.lit(0), F.lit(model.trees - 1))).alias(
        "tree_id"
    )
    candidates = repartition_across_cores(new_segments, SERIES, SEGMENT).select(
        SERIES, F.col(SEGMENT).cast("long"), all_tree_ids
    )
    rank = F.row_number().over(
        Window.partitionBy(*TREE_KEYS).orderBy(
            build_sort_key(F.col(SEGMENT))["lot"], SEGMENT
        )
    )
    bottom_k = candidates.withColumn("rank", rank).where(
        F.col("rank") <= model.sample_size
    )
    new_samples = bottom_k.groupBy(*TREE_KEYS).agg(
        take_bottom_k(F.collect_list(SEGMENT)).alias("sample")
    )
    if previous_trees is None:
        return new_samples
    joined = new_samples.join(
        previous_trees.select(*TREE_KEYS, F.col("sample").alias("before")),
        TREE_KEYS,
        "left",
    )
    merged = joined.withColumn(
        "sample", F.coalesce(take_bottom_k(F.concat("before", "sample")), "sample")
    )
    return merged.where(~F.col("sample").eqNullSafe(F.col("before"))).drop("before")


def _grow_trees(
    samples: DataFrame, points: DataFrame, model: ModelSettings
) -> DataFrame:
    seed = model.seed

    def grow_series_trees(tree_samples: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(SEGMENT)
        n_trees = len(tree_samples)
        segment_ids = (
            tree_samples["sample"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(n_trees, -1)
        )
        vectors = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        points_by_tree = vectors[np.searchsorted(rows[SEGMENT].to_numpy(), segment_ids)]
        forest, depths = trees.grow_independently(
            points_by_tree,
            [[seed, tree_id] for tree_id in tree_samples["tree_id"].to_pylist()],
        )
        offsets = pa.array(forest.offsets, pa.int32())
        return pa.table(
            {
                **{name: tree_samples[name] for name in (*TREE_KEYS, "sample")},
                "n_samples": np.full(n_trees, segment_ids.shape[1], np.int32),
                "depth": depths,
                "node_feature": pa.ListArray.from_arrays(offsets, forest.feature),
                "node_value": pa.ListArray.from_arrays(offsets, forest.value),
                "fills": list(forest.fills),
            }
        )

    left, right = (
        repartition_across_cores(df, SERIES).groupBy(SERIES) for df in (samples, points)
    )
    schema = f"{SERIES} {samples.schema[SERIES].dataType.simpleString()}, {TREE_SCHEMA}"
    return left.cogroup(right).applyInArrow(grow_series_trees, schema)
