"""Test the clustering operators against brute-force reference implementations that compute all pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from dunlin.definitions import load_sql_definition
from dunlin.operators.clustering.components import connected_components
from dunlin.operators.clustering.dbscan import DbscanParams, dbscan
from dunlin.operators.clustering.kmeans import (
    KMeansParams,
    fit_kmeans,
    with_cluster_labels,
)
from dunlin.operators.clustering.metric_tree import BLOCK_POINTS, MetricTree
from dunlin.operators.clustering.separation import (
    compute_validity_indices,
    max_overlap_ratios,
)
from dunlin.operators.frames import map_concurrently, create_small_table
from dunlin.sources.workspace import pin
from tests.support import records, run_sql


def pairwise_distances(points):
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def naive_dbscan(points, eps, min_samples):
    is_neighbour = pairwise_distances(points) <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.arange(len(points))
    while not np.array_equal(
        labels,
        new_labels := np.where(is_neighbour & is_core, labels, len(points)).min(axis=1),
    ):
        labels = new_labels
    return is_core, np.where(labels < len(points), labels, -1)


def naive_cluster_metrics(points, labels):
    points, (cluster_ids, labels) = points[labels >= 0], np.unique(
        labels[labels >= 0], return_inverse=True
    )
    n, k = len(points), len(cluster_ids)
    if not 1 < k < n:
        return [np.nan] * 3
    membership = labels[:, None] == np.arange(k)
    sizes = membership.sum(axis=0)
    distance_sums = pairwise_distances(points) @ membership
    intra_dist = distance_sums[membership] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    silhouette = np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()
    centroids = membership.T @ points / sizes[:, None]
    centroid_dist = np.linalg.norm(points - centroids[labels], axis=1)
    radii = centroid_dist @ membership / sizes
    davies_bouldin = (
        (
            (radii + radii[:, None])
            / (pairwise_distances(centroids) + np.diag([np.inf] * k))
        )
        .max(axis=1)
        .mean()
    )
    between_ss = sizes @ ((centroids - points.mean(axis=0)) ** 2).sum(axis=1)
    return [
        silhouette,
        davies_bouldin,
        between_ss / (k - 1) / ((centroid_dist**2).sum() / (n - k)),
    ]


def naive_silhouette(points, labels):
    """Compute the mean silhouette in batches, for inputs whose full distance matrix would not fit in memory."""
    order = labels.argsort()
    sizes = np.bincount(labels)
    squared_norms = (points**2).sum(axis=1)
    scores = []
    sorted_points_t = points[order].T.copy()
    for batch in np.array_split(np.arange(len(points)), len(points) // 16):
        distances = np.sqrt(
            np.abs(
                squared_norms[batch, None]
                + squared_norms[order]
                - 2 * points[batch] @ sorted_points_t
            )
        )
        membership = labels[batch, None] == np.arange(len(sizes))
        mean_distances = np.add.reduceat(
            distances, np.cumsum(sizes) - sizes, axis=1
        ) / (sizes - membership)
        intra_dist = mean_distances[membership]
        inter_dist = np.where(membership, np.inf, mean_distances).min(axis=1)
        scores.extend((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))
    return np.mean(scores)


def make_labelled_points_df(spark, points, *labels_per_run):
    rows = zip(range(len(points)), points, np.column_stack(labels_per_run))
    return create_small_table(
        spark, rows, "id int, vector array<double>, labels array<bigint>"
    )


def make_points_df(spark, points):
    return create_small_table(spark, enumerate(points), "id int, vector array<double>")


@pytest.fixture(scope="module")
def matrix(larger_sample):
    features_pdf = run_sql(
        load_sql_definition("client_cluster_matrix"), larger_sample
    ).to_pandas()
    return features_pdf.pivot(index="cliente_id", columns="feature", values="valor")


@pytest.mark.parametrize("block_points", [8, 100])
def test_dbscan_matches_reference_with_small_blocks(spark, block_points):
    rng = np.random.default_rng(0)
    blobs = rng.normal(size=(500, 3)) * 0.6 + rng.integers(0, 3, (500, 1)) * 2
    eps_spaced_chain = [[20 + step / 2, 0.1, 0.3] for step in range(120)]
    points = rng.permutation(
        np.vstack(
            [
                blobs,
                eps_spaced_chain,
                [[-9.0, 1, 1]] * 300,
                [[1e7, 0, 0], [1e7, 0.5, 0]],
            ]
        )
    )
    param_grid = [
        DbscanParams(0.5, 3),
        DbscanParams(0.5, 10),
        DbscanParams(0.25, 4),
        DbscanParams(0.5, 2),
    ]
    actual = (
        dbscan(make_points_df(spark, points), "id", param_grid, block_points)
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    min_id_by_node = actual.groupby("node")["id"].min()
    for run, params in enumerate(param_grid):
        is_core, labels = naive_dbscan(points, *params)
        assert actual["core"].str[run].tolist() == is_core.tolist()
        assert (
            actual["labels"].str[run].map(min_id_by_node).fillna(-1).tolist()
            == labels.tolist()
        )


def count_distance_computations(spark, points, params):
    distance_counter = spark.sparkContext.accumulator(0)
    dbscan(pin(make_points_df(spark, points)), "id", [params], meter=distance_counter)
    return distance_counter.value


def test_dbscan_avoids_all_pairs_comparison_in_dense_cluster(spark):
    dense_points = np.random.default_rng(4).normal(size=(12_000, 5)) / 100
    assert count_distance_computations(
        spark, dense_points, DbscanParams(0.5, 5)
    ) < 2 * BLOCK_POINTS * len(dense_points)


def test_dbscan_distance_computations_scale_subquadratically(spark, matrix):
    def count_at_scale(scale_factor):
        points = np.random.default_rng(6).normal(
            np.tile(matrix.to_numpy(), (scale_factor, 1)), 0.2
        )
        return count_distance_computations(spark, points, DbscanParams(3.0, 5))

    count_10x, count_100x = map_concurrently(spark, count_at_scale, (10, 100))
    assert count_100x < 20 * count_10x


def test_metric_tree_splits_duplicate_points_into_blocks(spark):
    points_df = pin(
        make_points_df(spark, [[0.1, 0.7]] * 200 + [[5.0, 5.0]]).selectExpr(
            "'' AS cell", "id AS node", "vector"
        )
    )
    block_sizes = [
        size
        for _, size in MetricTree(points_df, block_points=50)
        .points.groupBy("cell")
        .count()
        .collect()
    ]
    assert sum(block_sizes) == 201 and max(block_sizes) <= 50


def test_max_overlap_ratios_are_exact_and_prune_comparisons_for_many_clusters(spark):
    rng, n_clusters = np.random.default_rng(7), 50_000
    centroids = rng.normal(size=(n_clusters, 4))
    radii = rng.lognormal(-3, 0.5, n_clusters) * (rng.random(n_clusters) > 0.1)
    centroids[1], radii[2] = centroids[0], 3.0
    rows = (
        (0, "0", str(cluster_id), *cluster)
        for cluster_id, cluster in enumerate(zip(centroids, radii))
    )
    clusters_df = pin(
        create_small_table(
            spark,
            rows,
            "run int, cell string, node string, vector array<double>, radius double",
        )
    )
    distance_counter = spark.sparkContext.accumulator(0)
    actual = {
        int(row["node"]): row["overlap"]
        for row in records(
            max_overlap_ratios(MetricTree(clusters_df, meter=distance_counter))
        )
    }
    assert len(actual) == n_clusters and distance_counter.value < n_clusters**2 / 10
    for cluster_id in [1, 2, *range(0, n_clusters, 50)]:
        distances = np.linalg.norm(centroids - centroids[cluster_id], axis=1)
        assert actual[cluster_id] == pytest.approx(
            (
                (radii + radii[cluster_id])[distances > 0] / distances[distances > 0]
            ).max()
        )


def test_connected_components_handles_graphs_too_large_for_one_task(spark):
    shuffled_nodes = np.random.default_rng(1).permutation(300).tolist()
    paths = [shuffled_nodes[:200], shuffled_nodes[200:]]
    edges = [(0, *edge) for path in paths for edge in zip(path, path[1:])] + [
        (1, 50, spoke) for spoke in range(9, 99)
    ]
    components_df = connected_components(
        create_small_table(spark, edges, "graph int, node bigint, other bigint"),
        max_in_task=0,
    )
    expected = [(0, node, min(path)) for path in paths for node in path] + [
        (1, node, 9) for node in range(9, 99)
    ]
    assert sorted(map(tuple, components_df.collect())) == sorted(
        row for row in expected if row[1] != row[2]
    )


def test_silhouette_is_within_error_bound_for_skewed_cluster_sizes(spark):
    rng = np.random.default_rng(8)
    labels = np.concatenate([np.repeat(np.arange(3000), 3), np.full(6000, 3000)])
    small_cluster_points = rng.normal(
        rng.uniform(-15, 15, (3000, 3))[labels[:9000]], 0.5
    )
    points = np.vstack(
        [small_cluster_points, rng.standard_t(3, (5999, 3)), [[1e5, 0, 0]]]
    )
    distance_counter = spark.sparkContext.accumulator(0)
    metrics = compute_validity_indices(
        pin(make_labelled_points_df(spark, points, labels)),
        "id",
        1,
        block_points=256,
        meter=distance_counter,
    ).first()
    assert (
        abs(metrics.silhouette - naive_silhouette(points, labels))
        <= metrics.silhouette_error
        <= 0.03
    )
    assert distance_counter.value < len(points) * metrics.n_clusters / 4


def test_kmeans_converges_on_full_dataset(spark):
    rng, n_points = np.random.default_rng(3), 20_480
    points = np.vstack(
        [
            rng.normal(size=(n_points, 3)) + rng.integers(0, 3, (n_points, 1)) * 2,
            [[9e11, 1e11 / 3, 0]],
        ]
    )
    (model,) = fit_kmeans(
        make_points_df(spark, points), "id", [KMeansParams(4, "k-means++", 5)], seed=1
    )
    labels = np.linalg.norm(points[:, None] - model.centres, axis=2).argmin(axis=1)
    centroid_dist = np.linalg.norm(
        points[:, None] - pd.DataFrame(points).groupby(labels).mean().to_numpy(), axis=2
    )
    assert model.inertia == pytest.approx(
        (centroid_dist[np.arange(len(points)), labels] ** 2).sum()
    )
    assert (centroid_dist.argmin(axis=1) == labels).mean() > 0.999
    assert np.bincount(labels).min() == 1


def test_small_outlier_cluster_is_detected_and_included_in_silhouette(spark):
    rng = np.random.default_rng(5)
    inliers = rng.standard_t(4, (21_000, 10)) + 3 * rng.integers(0, 2, (21_000, 1))
    points = np.vstack([inliers, rng.normal(200, 1, (6, 10))])
    points_df = make_points_df(spark, points).repartition(4)
    labelled_df = with_cluster_labels(
        points_df,
        fit_kmeans(points_df, "id", [KMeansParams(3, "k-means++", 5)], seed=1),
    )
    labels = (
        labelled_df.toArrow().to_pandas().sort_values("id").labels.str[0].to_numpy()
    )
    assert (labels == labels[-1]).sum() == 6 and len(set(labels[-6:])) == 1

    metrics = compute_validity_indices(labelled_df, "id", 1).first()
    assert abs(metrics.silhouette - naive_silhouette(points, labels)) < min(
        0.01, metrics.silhouette_error + 1e-7
    )
    assert metrics.silhouette_error <= 0.03


def test_kmeans_cluster_count_is_capped_at_distinct_points(spark):
    points_df = make_points_df(spark, [[0.0, 0.0]] * 5 + [[1.0, 2.0]])
    for model in fit_kmeans(
        points_df,
        "id",
        [KMeansParams(3, "random", 2), KMeansParams(3, "k-means++", 2)],
        seed=1,
    ):
        assert (model.centres.tolist(), model.inertia) == ([[0, 0], [1, 2]], 0)
