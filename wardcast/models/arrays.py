"""Conversions between Arrow columns of equal-length arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.ListArray, dtype: type) -> np.ndarray:
    """Convert a non-empty list column to a matrix with one row per array. Null elements become NaN."""
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype, copy=False)
        .reshape(len(column), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
