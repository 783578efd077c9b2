"""Vectorized operations on batches of resampled cycles. Each matrix row is one cycle's curve.

Spark evaluates array functions element by element, outside whole-stage codegen. These operations process
thousands of elements per cycle and run many times faster in NumPy.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from cyclewatch.functions.scalars import (
    EPSILON,
    OVERFLOW_THRESHOLD,
    OVERFLOW_SCALE_FACTOR,
)


def to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert the non-null lists to matrix rows. Each list must have `width` elements."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def resample(cycles: pa.ListArray, num_points: int) -> np.ndarray:
    """Linearly interpolate each cycle at `num_points` evenly spaced points from index 0 to its last index.

    Each cycle is an unordered list of (index, value) samples. Only the samples adjacent to an
    interpolation point are required.
    """
    indices, values = (field.to_numpy() for field in cycles.flatten().flatten())
    counts = cycles.value_lengths().to_numpy()
    last_indices = np.maximum.reduceat(indices, np.cumsum(counts) - counts)

    # Concatenate the cycles on one axis so a single sort and search covers the whole batch.
    offsets = np.cumsum(last_indices + 1) - (last_indices + 1)
    positions = indices + np.repeat(offsets, counts)
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    halved = values[order] / 2
    floor_indices, remainder = np.divmod(
        last_indices[:, None] * np.arange(num_points), num_points - 1
    )
    left = np.searchsorted(positions, offsets[:, None] + floor_indices)
    return 2 * (
        halved[left]
        + (halved[left + (remainder > 0)] - halved[left])
        * (remainder / (num_points - 1))
    )


def trailing_means(curves: np.ndarray, window_sizes: np.ndarray) -> np.ndarray:
    """Return the rolling mean for each of the last `len(window_sizes)` curves.

    Each window has its own size and ends at the current curve, inclusive.
    """
    # Dividing by a power of two first is exact and keeps the totals from overflowing.
    scale = 2.0 ** int(window_sizes.max(initial=0)).bit_length()
    curves, totals = curves / scale, np.zeros((len(window_sizes), curves.shape[1]))
    for lag in range(window_sizes.max(initial=0)):
        lagged = curves[len(curves) - len(window_sizes) - lag : len(curves) - lag]
        np.add(totals, lagged, out=totals, where=(lag < window_sizes)[:, None])
    return totals / window_sizes[:, None] * scale


def standardize(curves: np.ndarray) -> np.ndarray:
    """Z-score each curve as `(value - mean) / (sample stddev + EPSILON)`. Constant curves become zeros."""
    scale = np.where(
        np.abs(curves).max(axis=1, keepdims=True) > OVERFLOW_THRESHOLD,
        OVERFLOW_SCALE_FACTOR,
        1.0,
    )
    shifted = curves * scale - curves[:, :1] * scale
    stddev = shifted.std(axis=1, ddof=1, keepdims=True)
    return (shifted - shifted.mean(axis=1, keepdims=True)) / (stddev + EPSILON * scale)


def damped_correlation(curves: np.ndarray, other_curves: np.ndarray) -> np.ndarray:
    """Return about `(n - 1) / n` times the Pearson correlation over `n` points, or 0 if either curve is constant."""
    return (standardize(curves) * standardize(other_curves)).mean(axis=1) + 0.0


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
