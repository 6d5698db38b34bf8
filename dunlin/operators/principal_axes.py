"""Principal component analysis (PCA) of a table of vectors.

Spark ML's PCA does not centre its output, and its pure-Java decomposition can fail to converge when several fits start
concurrently. This module computes the Gram matrix in a single pass and decomposes only that small matrix.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.functions.vectors import vector_sum
from dunlin.operators.arrays import from_matrix, register_pickle_by_value, to_matrix


class PrincipalAxes(NamedTuple):
    """The mean, the unit eigenvectors (one per column, largest loading positive) and their explained variance ratios."""

    mean: np.ndarray
    directions: np.ndarray
    shares: np.ndarray


def compute_principal_axes(points: DataFrame) -> PrincipalAxes:
    """Compute all principal axes of ``vector`` in descending order of variance. The input should be roughly centred."""
    gram_matrices = points.select("vector").mapInArrow(
        _compute_gram_matrices, "products array<double>"
    )
    (sums,) = gram_matrices.agg(vector_sum("products")).first()
    moments = np.reshape(sums, (math.isqrt(len(sums)), -1)) / sums[0]
    mean = moments[0, 1:]
    variances, directions = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    variances = variances[::-1].clip(min=0)
    directions = directions[:, ::-1]
    largest_loadings = directions[
        np.abs(directions).argmax(axis=0), np.arange(len(mean))
    ]
    return PrincipalAxes(
        mean, directions * np.sign(largest_loadings), variances / (variances.sum() or 1)
    )


def project(points: DataFrame, axes: PrincipalAxes, count: int) -> DataFrame:
    """Replace ``vector`` with its mean-centred projection onto the first ``count`` principal axes."""
    mean = axes.mean
    directions = axes.directions[:, :count]
    vector_index = points.columns.index("vector")

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                vector_index,
                "vector",
                from_matrix((to_matrix(batch["vector"]) - mean) @ directions),
            )

    return points.mapInArrow(project_batches, points.schema.toNullable())


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["vector"])]
        )
        yield pa.record_batch({"products": [(design_matrix.T @ design_matrix).ravel()]})


register_pickle_by_value(__name__)
