"""Building and traversing isolation trees (Liu, Ting and Zhou, 2008) inside a Spark task.

A tree is stored as two node arrays in breadth-first order. `feature` is the column that a node
splits on, or -1 for a leaf. `value` is the split threshold of an internal node, or the path length
of a leaf. The children of the k-th internal node are nodes 2k + 1 and 2k + 2.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

LEAF = -1
_SCORING_BATCH_SIZE = 256

# Standardised values this close differ only because of Spark's summation order. Splitting
# between them would make the trees depend on how the readings were partitioned.
_NOISE_TOLERANCE = 1e-12


class Forest(NamedTuple):
    """The concatenated nodes of all trees; tree `t` spans `offsets[t]` to `offsets[t + 1]`.

    If `fills` is set, points may contain NaN, which each tree imputes with its own fill value for that feature.
    """

    offsets: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    fills: np.ndarray | None = None


def expected_path_length(size: np.ndarray) -> np.ndarray:
    """Return the mean depth at which a point would be isolated among `size` points."""
    size = np.asarray(size, dtype=float)
    harmonic = np.log(np.maximum(size - 1, 1)) + np.euler_gamma
    return np.where(size > 2, 2 * harmonic - 2 * (size - 1) / size, size - 1)


def draw_samples(
    population: int, n_trees: int, sample_size: int, seed: int
) -> np.ndarray:
    """Deterministically sample row numbers below `population` for each tree, without replacement."""
    if population <= sample_size:
        return np.tile(np.arange(population), (n_trees, 1))
    rng = np.random.default_rng([seed, population, 0])
    return np.stack(
        [rng.choice(population, sample_size, replace=False) for _ in range(n_trees)]
    )


def draw_split_params(
    rng: np.random.Generator, n_trees: int, sample_size: int, n_features: int
) -> np.ndarray:
    """Draw a priority per feature and a split fraction for every potential internal node of each tree."""
    return rng.random((n_trees, 2 ** math.ceil(math.log2(sample_size)), n_features + 1))


def grow_independently(
    samples: np.ndarray, seeds: Sequence[Sequence[int]]
) -> tuple[Forest, np.ndarray]:
    """Like `grow`, for a (tree, row, feature) array that may contain NaN. A tree depends only on its rows and seed."""
    n_trees, sample_size, n_features = samples.shape
    is_present = ~np.isnan(samples)
    # Scaling by powers of two normalises each feature to about 1, and restores the thresholds, without rounding error.
    exponents = np.frexp(np.abs(np.nan_to_num(samples)).max(axis=1))[1]
    scaled = np.ldexp(np.nan_to_num(samples), -exponents[:, None])
    means = scaled.sum(axis=1) / np.maximum(is_present.sum(axis=1), 1)
    points = np.where(is_present, scaled, means[:, None]).reshape(-1, n_features)
    split_params = np.concatenate(
        [
            draw_split_params(np.random.default_rng(seed), 1, sample_size, n_features)
            for seed in seeds
        ]
    )
    forest, depths = grow(
        points, np.arange(len(points)).reshape(n_trees, sample_size), split_params
    )
    node_exponents = exponents[
        np.repeat(np.arange(n_trees), np.diff(forest.offsets)), forest.feature
    ]
    values = np.ldexp(forest.value, np.where(forest.feature == LEAF, 0, node_exponents))
    return forest._replace(value=values, fills=np.ldexp(means, exponents)), depths


def grow(
    points: np.ndarray, sample_indices: np.ndarray, split_params: np.ndarray
) -> tuple[Forest, np.ndarray]:
    """Grow one tree per row of `sample_indices`, which index `points`. Return the forest and tree depths.

    All trees grow together, one level at a time. `point_indices` lists the sampled points grouped by node.
    """
    n_trees, sample_size = sample_indices.shape
    max_depth = math.ceil(math.log2(sample_size))
    point_indices = sample_indices.ravel()
    sizes = np.full(n_trees, sample_size)
    tree_ids = np.arange(n_trees)
    levels, depths = [], np.zeros(n_trees, np.int32)
    for depth in range(max_depth + 1):
        can_split = (sizes > 1) & (depth < max_depth)
        param_indices = (
            2**depth - 1 + np.arange(len(sizes)) - np.searchsorted(tree_ids, tree_ids)
        )
        node_params = split_params[tree_ids[can_split], param_indices[can_split]]
        feature, threshold = _choose_splits(
            points, point_indices, sizes, can_split, node_params
        )
        is_split = feature != LEAF
        levels.append(
            (
                tree_ids,
                feature,
                np.where(is_split, threshold, depth + expected_path_length(sizes)),
            )
        )
        depths[tree_ids] = depth

        point_indices = point_indices[np.repeat(is_split, sizes)]
        sizes = sizes[is_split]
        goes_right = points[
            point_indices, np.repeat(feature[is_split], sizes)
        ] > np.repeat(threshold[is_split], sizes)
        child = 2 * np.repeat(np.arange(len(sizes)), sizes) + goes_right
        point_indices = point_indices[np.argsort(child, kind="stable")]
        sizes = np.bincount(child)
        tree_ids = np.repeat(tree_ids[is_split], 2)

    tree_ids, feature, value = (np.concatenate(part) for part in zip(*levels))
    tree_order = np.argsort(tree_ids, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(tree_ids))])
    return Forest(offsets, feature[tree_order], value[tree_order]), depths


def _choose_splits(
    points: np.ndarray,
    point_indices: np.ndarray,
    sizes: np.ndarray,
    can_split: np.ndarray,
    split_params: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a non-constant feature and a threshold within its range for each node; `LEAF` if all are constant.

    Trying the features in random order selects uniformly among the non-constant ones, and nearly always
    requires computing the range of only one.
    """
    feature = np.full(len(sizes), LEAF, np.int16)
    threshold = np.zeros(len(sizes))
    nodes = np.flatnonzero(can_split)
    point_indices = point_indices[np.repeat(can_split, sizes)]
    priority = split_params[:, :-1]
    fraction = split_params[:, -1]
    for _ in range(points.shape[1]):
        if not len(nodes):
            break
        candidates = priority.argmax(axis=1)
        counts = sizes[nodes]
        values = points[point_indices, np.repeat(candidates, counts)]
        starts = np.cumsum(counts) - counts
        low = np.minimum.reduceat(values, starts)
        high = np.maximum.reduceat(values, starts)
        has_variance = high - low > _NOISE_TOLERANCE
        feature[nodes[has_variance]] = candidates[has_variance]
        threshold[nodes] = np.minimum(
            low + (high - low) * fraction, np.nextafter(high, low)
        )
        priority[np.arange(len(nodes)), candidates] = -1
        nodes = nodes[~has_variance]
        priority = priority[~has_variance]
        fraction = fraction[~has_variance]
        point_indices = point_indices[np.repeat(~has_variance, counts)]
    return feature, threshold


def isolation_scores(
    forest: Forest, points: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return `-2 ** -(mean path length / expected path length)`, which is near -1 for easily isolated points."""
    roots = forest.offsets[:-1]
    is_split = forest.feature != LEAF
    splits_before = np.cumsum(is_split) - is_split
    first_child = (
        np.repeat(roots + 1 - 2 * splits_before[roots], np.diff(forest.offsets))
        + 2 * splits_before
    )

    # Each leaf points to itself, so every traversal can run for the same number of steps.
    left = np.where(is_split, first_child, np.arange(len(is_split)))
    threshold = np.where(is_split, forest.value, np.inf)
    feature = np.maximum(forest.feature, 0).astype(np.intp)
    tree_ids = np.repeat(np.arange(len(roots)), np.diff(forest.offsets))
    fill_values = None if forest.fills is None else forest.fills[tree_ids, feature]
    path_lengths = np.empty(len(points))
    for start in range(0, len(points), _SCORING_BATCH_SIZE):
        batch = points[start : start + _SCORING_BATCH_SIZE]
        row_start = np.arange(len(batch))[:, None] * batch.shape[1]
        node = np.tile(roots, (len(batch), 1))
        for _ in range(math.ceil(math.log2(sample_size))):
            values = batch.take(row_start + feature.take(node))
            if fill_values is not None:
                values = np.where(np.isnan(values), fill_values.take(node), values)
            node = left.take(node) + (values > threshold.take(node))
        path_lengths[start : start + len(batch)] = forest.value.take(node).mean(axis=1)
    return -np.exp2(-path_lengths / max(float(expected_path_length(sample_size)), 1.0))


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
