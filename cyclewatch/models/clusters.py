"""K-means clustering of cycle shapes. Several machines feed one motor, so a single template blurs their curves.

MLlib's k-means samples its initial centroids per partition, so its results vary with the size of the Spark
cluster. Here the centroids are initialised from a bounded sample that depends only on the shapes, and Lloyd's
algorithm then runs over all cycles until convergence is verified.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions import curves
from cyclewatch.workspace import store

_INIT_SAMPLE_SIZE = 10_000
_MAX_ITERATIONS = 1_000

# Maximum fraction of cycles that may be closer to another cluster's mean than to their own at convergence.
_REASSIGNMENT_TOLERANCE = 0.005


class _Clusters(NamedTuple):
    """The `centres` used for nearest-centroid assignment, and the `means` and `sizes` of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def _centroid_distances(shapes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(shapes - centre, axis=1) for centre in centres]
    )


def _compute_cluster_stats(
    shapes: np.ndarray, centres: np.ndarray, earlier: np.ndarray
) -> np.ndarray:
    """Return each cluster's size, the count reassigned to it since the `earlier` centroids, and its shapes' sum."""
    distances = _centroid_distances(shapes, centres)
    previous_cluster_distances = distances[
        np.arange(len(shapes)), _centroid_distances(shapes, earlier).argmin(axis=1)
    ]
    shape_stats = np.column_stack(
        [
            np.ones(len(shapes)),
            previous_cluster_distances > distances.min(axis=1) + 1e-9,
            shapes,
        ]
    )
    cluster_ids = distances.argmin(axis=1)
    return np.stack(
        [
            shape_stats[cluster_ids == cluster_id].sum(axis=0)
            for cluster_id in range(len(centres))
        ]
    )


def _run_kmeans(
    compute_stats: Callable[..., np.ndarray], centres: np.ndarray, sample: np.ndarray
) -> _Clusters:
    """Run Lloyd's algorithm until reassignments are within tolerance, reinitialising empty clusters from `sample`."""
    result = None
    for _ in range(_MAX_ITERATIONS):
        sizes, reassigned_counts, sums = np.split(
            compute_stats(centres, result.centres if result else centres),
            [1, 2],
            axis=1,
        )
        if result and reassigned_counts.sum() <= _REASSIGNMENT_TOLERANCE * sizes.sum():
            return result
        if sizes.all():
            result = _Clusters(centres, sums / sizes, sizes.ravel().astype(np.int64))
            centres = result.means
        else:
            result, centres = None, centres.copy()
            centres[sizes.argmin()] = sample[
                _centroid_distances(sample, centres).min(axis=1).argmax()
            ]
    raise RuntimeError(f"The shape clusters did not settle in {_MAX_ITERATIONS} steps.")


def _init_kmeans_plus_plus(sample: np.ndarray, clusters: int, seed: int) -> np.ndarray:
    """Choose initial centroids with k-means++, sampling by squared distance to the nearest centroid so far."""
    rng = np.random.default_rng(seed)
    centres = sample[:1]
    while len(centres) < clusters:
        squared_distances = _centroid_distances(sample, centres).min(axis=1) ** 2
        centres = np.vstack(
            [centres, rng.choice(sample, p=squared_distances / squared_distances.sum())]
        )
    return centres


def cluster_shapes(cycles: DataFrame, clusters: int = 8, seed: int = 42) -> DataFrame:
    """Cluster resampled cycles with k-means on their standardised `points`, ignoring offset and amplitude.

    Replaces `points` with `cluster_id`, `cluster_size` and the `distance` from the cycle's shape to its
    cluster's mean shape. If there are at most `clusters` distinct shapes, each forms its own cluster.
    """

    def to_matrix(list_array: pa.Array) -> np.ndarray:
        return curves.to_matrix(list_array, len(list_array[0]))

    @F.arrow_udf("array<double>")
    def standardize(points: pa.Array) -> pa.Array:
        return curves.to_list_array(curves.standardize(to_matrix(points)))

    shapes_df = store(
        cycles.withColumn("shape", standardize("points")).drop("points"), "shapes"
    )

    def compute_global_stats(centres: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        def compute_batch_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                flat_stats = _compute_cluster_stats(
                    to_matrix(batch["shape"]), centres, earlier
                ).ravel()
                yield pa.record_batch(
                    {"cell": np.arange(len(flat_stats)), "value": flat_stats}
                )

        partial_stats_df = shapes_df.select("shape").mapInArrow(
            compute_batch_stats, "cell bigint, value double"
        )
        totals = (
            partial_stats_df.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        return totals["value"].to_numpy().reshape(len(centres), -1)

    sample_table = (
        shapes_df.select("shape")
        .distinct()
        .orderBy(F.xxhash64("shape"))
        .limit(_INIT_SAMPLE_SIZE)
        .toArrow()
    )
    model = None
    if len(sample_table):
        sample = to_matrix(sample_table["shape"].combine_chunks())
        initial_centres = (
            np.unique(sample, axis=0)
            if len(sample) <= clusters
            else _init_kmeans_plus_plus(sample, clusters, seed)
        )
        model = _run_kmeans(
            compute_global_stats,
            _run_kmeans(
                partial(_compute_cluster_stats, sample), initial_centres, sample
            ).centres,
            sample,
        )

    @F.arrow_udf("cluster_id int, cluster_size bigint, distance double")
    def assign_cluster(shape: pa.Array) -> pa.Array:
        cluster_ids = _centroid_distances(to_matrix(shape), model.centres).argmin(
            axis=1
        )
        fields = [
            cluster_ids.astype(np.int32),
            model.sizes[cluster_ids],
            np.linalg.norm(to_matrix(shape) - model.means[cluster_ids], axis=1),
        ]
        return pa.StructArray.from_arrays(
            fields, ["cluster_id", "cluster_size", "distance"]
        )

    return (
        shapes_df.withColumn("shape", assign_cluster("shape"))
        .select("*", "shape.*")
        .drop("shape")
    )


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
