"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def parent_row_indices(lists: ArrowColumn) -> np.ndarray:
    """Return the source row index for each element of :func:`flatten_values`."""
    return np.repeat(
        np.arange(len(lists)), np.asarray(pc.list_value_length(lists).fill_null(0))
    )


def to_matrix(vectors: ArrowColumn, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix. ``width`` is required if the input may be empty."""
    return flatten_values(vectors).astype(np.float64).reshape(len(vectors), width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
