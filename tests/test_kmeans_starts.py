"""K-means initializations share matrix products but each gets its own cluster totals."""

import numpy as np
import pytest

from dunlin.operators.clustering import kmeans


def test_batches_cluster_totals_across_initializations_and_assigns_ties_to_first_centroid():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 4, (600, 3)).astype(float)
    initializations = [
        rng.integers(0, 4, (1 + i % 5, 3)).astype(float) for i in range(300)
    ]
    actual = kmeans._compute_cluster_totals(vectors, None, initializations)
    for centroids, totals in zip(initializations, actual, strict=True):
        sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        membership = sq_distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        assert totals == pytest.approx(
            (
                membership
                @ np.c_[np.ones(len(vectors)), sq_distances.min(axis=1), vectors]
            ).ravel()
        )
