"""Convert numeric vectors between Arrow and NumPy for operators that do matrix computations on executors."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_LARGE_SQUARED_NORM = 1e8


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Null elements become NaN."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    squared_norms = np.einsum("ij,ij->i", left, left)
    distances = -2 * left @ right.T
    distances += squared_norms[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    # Recompute large-norm rows directly to avoid catastrophic cancellation, which one very large client can trigger.
    for row in np.flatnonzero(squared_norms > _LARGE_SQUARED_NORM):
        distances[row] = ((right - left[row]) ** 2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def rounding_error_bound(vectors: np.ndarray) -> np.ndarray:
    """Return an upper bound on the rounding error each vector adds to ``squared_distances``. It grows with the norm."""
    return 1e-13 * (1 + np.einsum("ij,ij->i", vectors, vectors))


register_pickle_by_value(__name__)
