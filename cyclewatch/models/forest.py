"""Isolation Forests over segment features: segments isolated in few random splits are anomalous.

Fitting never collects a motor's segments. They are assigned row numbers, each tree samples from those
numbers, and only the sampled rows, at most `trees * sample_size`, reach the task that grows the
forest. Scoring shards a motor's segments across as many tasks as needed, each with its own copy
of the motor's trees. Results are independent of the stored row order and of the other motors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cyclewatch.functions.scalars import constant_join_key
from cyclewatch.models import trees
from cyclewatch.models.base import AnomalyModel
from cyclewatch.models.scaling import FeatureScaler
from cyclewatch.ordering import (
    GroupSizes,
    Ordered,
    group_total,
    measure_groups,
    position,
    with_quantiles,
)
from cyclewatch.schema import SEGMENT, SERIES, require_columns
from cyclewatch.session import fixed_partitions
from cyclewatch.settings import ModelSettings
from cyclewatch.workspace import store

_TREE_SCHEMA = "tree_id int, n_segments bigint, n_samples int, depth int, node_feature array<smallint>, node_value array<double>"
_ROWS_PER_SCORING_TASK = 50_000


class IsolationForest(AnomalyModel):
    """One forest per motor. About `contamination` of a motor's training segments score below 0.

    A fitted model consists of `scaler`, `trees` (one row per tree) and `thresholds`, which holds each
    motor's raw score `offset`. Training is deterministic, so the trees remain a lazy DataFrame until
    saved; to score repeatedly, use a saved and reloaded model.
    """

    _calibration_columns = ("offset",)
    _transient = (*AnomalyModel._transient, "_training_vectors")

    def _with_vector(self, df: DataFrame) -> DataFrame:
        return self.scaler.with_vector(df, "vector")

    def _with_populations(self) -> DataFrame:
        """Return the trees with `n_segments`, the size of the population each was sampled from."""
        return self.trees

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Return `df` with the grouping column that assigns each row to a forest."""
        return df

    def _in_drawing_order(self, vectors: DataFrame) -> Ordered:
        return Ordered.of(vectors, [SERIES], [SEGMENT], self._bound)

    def _learn(self, df: DataFrame) -> None:
        require_columns(df.columns, [SERIES, SEGMENT], "Fitting a forest")
        model = self.settings.model
        self._bound = measure_groups(self._grouped(df), [self.group])
        self.scaler = FeatureScaler.fit(df, model.features)
        self._training_vectors = vectors = self._with_vector(self._grouped(df))
        if self._bound.fits and self._bound.longest <= model.trees * model.sample_size:
            candidates = _with_row_numbers(
                self._in_drawing_order(repartition_across_cores(vectors, self.group))
            )
        else:
            self._training_vectors = store(vectors, "scaled-features")
            candidates = _filter_sampled_rows(
                _with_row_numbers(self._in_drawing_order(self._training_vectors)),
                self.group,
                model,
            )
        self.trees = _grow_forests(candidates, self.group, model)

    def _training_scores(self) -> DataFrame:
        raw_scores = _score_with_forests(
            self._training_vectors, self.trees, self.group, self._bound
        )
        raw_scores = raw_scores if self._bound.fits else store(raw_scores, "raw-scores")
        quantiles = {"offset": self.settings.model.contamination}
        return _apply_score_offset(
            with_quantiles(raw_scores, [self.group], "score", quantiles, self._bound)
        )

    def _score(self, df: DataFrame) -> DataFrame:
        grouped = self._grouped(df)
        vectors = self._with_vector(grouped)
        raw_scores = _score_with_forests(
            vectors, self.trees, self.group, measure_groups(grouped, [self.group])
        )
        return _apply_score_offset(
            raw_scores.join(
                self.thresholds.select(self.group, "offset"), self.group, "left"
            )
        ).select(*raw_scores.columns)

    def describe_trees(self) -> DataFrame:
        """Return one row per tree with its population and sample sizes, node and leaf counts, and depth."""
        self._require_fitted()
        n_nodes = F.size("node_feature")
        counts = {"n_nodes": n_nodes, "n_leaves": ((n_nodes + 1) / 2).cast("int")}
        tree_stats = self._with_populations().withColumns(counts)
        return tree_stats.select(
            self.group, "tree_id", "n_segments", "n_samples", *counts, "depth"
        )


class FleetIsolationForest(IsolationForest):
    """One forest for the pooled segments of all motors, so that scores are comparable across the fleet.

    Features are still scaled per motor. Results include a constant `fleet` column.
    """

    group = "fleet"

    def _grouped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.group, constant_join_key("all", SERIES))

    def _in_drawing_order(self, vectors: DataFrame) -> Ordered:
        hashed = vectors.withColumn("spread", F.xxhash64(SERIES, SEGMENT))
        return Ordered.of(
            hashed, [self.group], ["spread", SERIES, SEGMENT], self._bound
        )


def _apply_score_offset(raw_scores: DataFrame) -> DataFrame:
    return raw_scores.withColumn("score", F.col("score") - F.col("offset"))


def _with_row_numbers(ordered: Ordered) -> DataFrame:
    """Return each vector with its `row_number` and its group's row count, `population`."""
    numbered = ordered.scan(
        {"row_number": position(), "population": group_total(F.lit(1))}
    )
    return numbered.rows.select(*ordered.keys, "row_number", "population", "vector")


def _filter_sampled_rows(
    numbered: DataFrame, group_col: str, model: ModelSettings
) -> DataFrame:
    """Keep the rows sampled by at least one tree. The task that grows the trees reproduces the same samples."""
    sampling_args = (model.trees, model.sample_size, model.seed)

    @F.pandas_udf("array<bigint>")
    def sample_row_numbers(populations: pd.Series) -> pd.Series:
        return populations.map(
            lambda population: np.unique(trees.draw_samples(population, *sampling_args))
        )

    populations = repartition_across_cores(numbered.groupBy(group_col).count(), "count")
    sampled_keys = populations.select(
        group_col, F.explode(sample_row_numbers("count")).alias("row_number")
    )
    # Force a sort-merge join: Spark would estimate one key per group and broadcast them, however many there are.
    return repartition_across_cores(
        numbered.join(
            sampled_keys.hint("merge"), [group_col, "row_number"], "left_semi"
        ),
        group_col,
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count. The rows are few but expensive to process, and AQE would coalesce them."""
    return rows.repartition(fixed_partitions(rows.sparkSession), *keys)


def _grow_forests(
    candidates: DataFrame, group_col: str, model: ModelSettings
) -> DataFrame:
    n_trees = model.trees
    sample_size = model.sample_size
    seed = model.seed

    def grow_forest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_number")
        population = rows["population"][0].as_py()
        points = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        row_numbers = trees.draw_samples(population, n_trees, sample_size, seed)
        sample_indices = np.searchsorted(rows["row_number"].to_numpy(), row_numbers)
        split_params = trees.draw_split_params(
            np.random.default_rng([seed, population, 1]),
            *sample_indices.shape,
            points.shape[1],
        )
        forest, depths = trees.grow(points, sample_indices, split_params)
        offsets = pa.array(forest.offsets, pa.int32())
        return pa.table(
            {
                group_col: pa.repeat(rows[group_col][0], n_trees),
                "tree_id": np.arange(n_trees, dtype=np.int32),
                "n_segments": np.full(n_trees, population),
                "n_samples": np.full(n_trees, sample_indices.shape[1], np.int32),
                "depth": depths,
                "node_feature": pa.ListArray.from_arrays(offsets, forest.feature),
                "node_value": pa.ListArray.from_arrays(offsets, forest.value),
            }
        )

    schema = f"{group_col} {candidates.schema[group_col].dataType.simpleString()}, {_TREE_SCHEMA}"
    return (
        repartition_across_cores(candidates, group_col)
        .groupBy(group_col)
        .applyInArrow(grow_forest, schema)
    )


def _shard_by_group(
    vectors: DataFrame, forests: DataFrame, group_col: str, sizes: GroupSizes
) -> tuple[DataFrame, DataFrame]:
    """Salt each group's rows with a `shard` key, sized to the group, and replicate its trees to every shard."""
    if sizes.longest <= _ROWS_PER_SCORING_TASK:
        return vectors.withColumn("shard", F.lit(0)), forests.withColumn(
            "shard", F.lit(0)
        )
    shard_counts = store(
        vectors.groupBy(group_col).agg(
            F.ceil(F.count("*") / _ROWS_PER_SCORING_TASK).alias("shards")
        ),
        "shards",
    )
    shard_id = F.pmod(F.xxhash64(SERIES, SEGMENT), F.col("shards"))
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    return (
        vectors.join(shard_counts, group_col).select(
            *vectors.columns, shard_id.alias("shard")
        ),
        forests.join(shard_counts, group_col).select(
            *forests.columns, all_shard_ids.alias("shard")
        ),
    )


def _score_with_forests(
    vectors: DataFrame, forests: DataFrame, group_col: str, sizes: GroupSizes
) -> DataFrame:
    """Replace `vector` with the raw `score` from the group's forest, or null if the group has no forest."""

    def score_shard(rows: pa.Table, tree_rows: pa.Table) -> pa.Table:
        passthrough = rows.drop_columns(["vector", "shard"])
        if not len(rows) or not len(tree_rows):
            return passthrough.append_column("score", pa.nulls(len(rows), pa.float64()))
        tree_rows = tree_rows.sort_by("tree_id")
        features, values = (
            tree_rows[name].combine_chunks() for name in ("node_feature", "node_value")
        )
        forest = trees.Forest(
            features.offsets.to_numpy(),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        if "fills" in tree_rows.column_names:
            forest = forest._replace(fills=np.stack(tree_rows["fills"].to_numpy()))
        has_vector = rows["vector"].is_valid().to_numpy()
        scores = np.zeros(len(rows))
        if has_vector.any():
            points = (
                rows["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(has_vector.sum(), -1)
            )
            scores[has_vector] = trees.isolation_scores(
                forest, points, tree_rows["n_samples"][0].as_py()
            )
        return passthrough.append_column("score", pa.array(scores, mask=~has_vector))

    schema = StructType(
        [*vectors.drop("vector").schema, StructField("score", DoubleType())]
    )
    sharded_dfs = _shard_by_group(
        vectors, forests.drop("n_segments", "depth"), group_col, sizes
    )
    left, right = (
        repartition_across_cores(df, group_col, "shard").groupBy(group_col, "shard")
        for df in sharded_dfs
    )
    return left.cogroup(right).applyInArrow(score_shard, schema)
