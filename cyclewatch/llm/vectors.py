"""Conversion of numeric Arrow list arrays to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Return a matrix with one row per list, right-padded with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
