"""Split a cell of points around a few *pivots*, and compute lower bounds on the distance to each pivot's points.

Pivots are fitted on a bounded sample, then every point is assigned to its nearest pivot. The sample only affects the
quality of the split: the bounds are valid for any choice of pivots.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.functions.common import deterministic_uniform_sql
from dunlin.operators.arrays import (
    from_matrix,
    register_pickle_by_value,
    squared_distances,
    to_matrix,
)
from dunlin.operators.frames import join_lookup, broadcast_if_small, with_sql
from dunlin.operators.tiles import in_tiles, with_arrays
from dunlin.sources.workspace import pin, settle

FAN_OUT = 64

_SAMPLE_SIZE = 512
_LLOYD_ITERATIONS = 2
# Conservative bound on the rounding error of a squared distance, relative to the squared norms of its inputs.
_ROUNDING_TOLERANCE = 1e-12


def split_cells(points: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``cells`` and return the reassigned points and the ``pivot`` of each ``child`` of a ``cell``, both pinned.

    ``points`` must be pinned and have ``cell``, ``node``, ``vector`` and ``offset`` (squared distance to the cell
    centre). Each row of ``cells`` has a ``size``, a ``mass`` (sum of offsets) and ``parts`` (target child count).
    """
    # Half of the sample is weighted by distance, so outliers get their own pivots instead of inflating other radii.
    cell_points = join_lookup(points, broadcast_if_small(cells), "cell", how="inner")
    weighted = with_sql(
        cell_points,
        chance=f"{_SAMPLE_SIZE} * (1 / size + nvl(try_divide(offset, mass), 0))",
    )
    candidates = weighted.selectExpr(
        "cell",
        "vector",
        "chance",
        "parts",
        f"{deterministic_uniform_sql('cell', 'node')} / chance AS turn",
    )
    samples = candidates.filter("turn < 1").groupBy("cell")
    pivots = pin(
        samples.applyInArrow(
            _fit_cell_pivots, "cell string, child string, pivot array<double>"
        )
    )
    return settle(in_tiles(points, pivots, _assign_to_pivots, points.schema)), pivots


def fit_pivots(
    vectors: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Fit pivots with a few iterations of weighted k-means (Lloyd's algorithm), starting from ``seeds``."""
    pivots = seeds
    for _ in range(_LLOYD_ITERATIONS):
        nearest = nearest_pivots(vectors, pivots)
        member_weights = (nearest == np.arange(len(pivots))[:, None]) * weights
        pivots = pivots + member_weights @ (vectors - pivots[nearest]) / np.maximum(
            member_weights.sum(axis=1, keepdims=True), 1
        )
    return pivots


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest pivot. Zero-distance ties go round-robin, so duplicates split too."""
    origin = np.median(pivots, axis=0)
    tie_breakers = np.add.outer(np.arange(len(vectors)), np.arange(len(pivots))) % len(
        pivots
    )
    return (
        squared_distances(vectors - origin, pivots - origin)
        + np.finfo(float).tiny * tie_breakers
    ).argmin(axis=1)


def distance_lower_bounds(
    vectors: np.ndarray, pivots: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return, for each vector and pivot, a lower bound on the distance from the vector to any of the pivot's points.

    Those points lie within the pivot's radius, and beyond the hyperplane halfway to the vector's nearest pivot.
    """
    origin = np.median(pivots, axis=0)
    vectors = vectors - origin
    pivots = pivots - origin
    sq_distances = squared_distances(vectors, pivots)
    nearest = sq_distances.argmin(axis=1)
    sq_extents = (np.linalg.norm(pivots, axis=1) + radii) ** 2
    sq_lower_bounds = sq_distances - _ROUNDING_TOLERANCE * (
        ((vectors**2).sum(axis=1) + sq_extents[nearest])[:, None] + sq_extents
    )
    pivot_distances = np.linalg.norm(pivots[:, None] - pivots, axis=2)
    plane_bounds = (
        sq_lower_bounds - sq_distances.min(axis=1, keepdims=True)
    ) / np.where(pivot_distances > 0, 2 * pivot_distances, np.inf)[nearest]
    return np.maximum(
        np.maximum(plane_bounds, np.sqrt(np.maximum(sq_lower_bounds, 0)) - radii), 0
    )


def _fit_cell_pivots(sample: pa.Table) -> pa.Table:
    sample, cell = sample.sort_by("turn"), sample["cell"][0].as_py()
    vectors = to_matrix(sample["vector"])
    sample_weights = np.maximum(1 / sample["chance"].to_numpy(), 1)
    pivots = fit_pivots(
        vectors, sample_weights, vectors[: min(sample["parts"][0].as_py(), FAN_OUT)]
    )
    children = [f"{cell}/{index}" for index in range(len(pivots))]
    return pa.table(
        {"cell": [cell] * len(pivots), "child": children, "pivot": from_matrix(pivots)}
    )


def _assign_to_pivots(points: pa.Table, branches: pa.Table) -> pa.Table:
    vectors = to_matrix(points["vector"])
    pivots = to_matrix(branches["pivot"])
    nearest = nearest_pivots(vectors, pivots)
    offsets = ((vectors - pivots[nearest]) ** 2).sum(axis=1)
    return with_arrays(points, cell=branches["child"].take(nearest), offset=offsets)


register_pickle_by_value(__name__)
