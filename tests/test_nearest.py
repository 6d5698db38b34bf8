"""Nearest-neighbour search matches brute force while computing far fewer distances."""

import numpy as np
import pytest

from dunlin.operators.clustering.metric_tree import MetricTree
from dunlin.operators.clustering.nearest import find_nearest_points
from dunlin.operators.frames import map_concurrently, create_small_table
from dunlin.segments.explanations import compute_centroid_margins
from dunlin.segments.space import ClientSpace
from dunlin.sources.workspace import pin
from tests.support import assert_same_rows


def assert_nearest_neighbours_found(
    spark, points, queries, start_nodes, count, block_points, meter=None
):
    points_df = create_small_table(
        spark, enumerate(points.tolist()), "node int, vector array<double>"
    )
    query_rows = zip(range(len(queries)), queries.tolist(), start_nodes.tolist())
    tree = MetricTree(pin(points_df.selectExpr("*", "'' AS cell")), block_points, meter)
    result_df = find_nearest_points(
        tree,
        create_small_table(
            spark, query_rows, "id int, vector array<double>, start int"
        ),
        "id",
        count,
    )
    neighbours = np.array([row.nearest for row in sorted(result_df.collect())])
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    assert (
        neighbours[:, :, 1].tolist()
        == distances.argsort(kind="stable")[:, :count].tolist()
    )
    assert neighbours[:, :, 0] == pytest.approx(np.sort(distances)[:, :count])


def test_handles_ties_outliers_poor_start_nodes_and_too_few_points(spark):
    rng = np.random.default_rng(0)
    grid = np.vstack([rng.integers(0, 5, (90, 3)), [[1e7, 0, 0]]])
    queries = np.vstack([rng.integers(0, 10, (300, 3)) / 2, [[1e7, 1, 0]]])

    def check_neighbours(points):
        assert_nearest_neighbours_found(
            spark,
            points,
            queries,
            np.arange(len(queries)) % len(points),
            3,
            block_points=32,
        )

    map_concurrently(spark, check_neighbours, [grid, grid[:2]])


def test_handles_skewed_start_node_and_prunes_most_pairs(spark):
    rng = np.random.default_rng(1)
    distance_counter = spark.sparkContext.accumulator(0)
    points = rng.uniform(0, 100, (2000, 3))
    start_nodes = np.concatenate(
        [np.zeros(2500, int), rng.integers(0, len(points), 5000)]
    )
    queries = points[start_nodes] + rng.normal(0, 2, (len(start_nodes), 3))
    assert_nearest_neighbours_found(
        spark, points, queries, start_nodes, 2, block_points=128, meter=distance_counter
    )
    assert distance_counter.value < 0.15 * len(points) * len(queries)


def test_centroid_margins_match_between_broadcast_and_tree_search(spark):
    rng = np.random.default_rng(2)
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(0, 60, 400)])
    points = rng.uniform(0, 20, (60, 2))[cluster_ids] + rng.normal(
        size=(len(cluster_ids), 2)
    )
    rows = [
        (f"c{i}", *point, cluster_id)
        for i, (point, cluster_id) in enumerate(zip(points, cluster_ids))
    ]
    rows += [("twin", 50.0, 50.0, 61), ("other twin", 50.0, 50.0, 60)]
    clients_df = create_small_table(
        spark, rows, "cliente_id string, x double, y double, cluster int"
    )
    space = ClientSpace(clients_df, ["x", "y"])
    assignments_df = clients_df.select("cliente_id", "cluster")
    broadcast_result, search_result = map_concurrently(
        spark,
        lambda limit: compute_centroid_margins(space, assignments_df, limit).toArrow(),
        [100, 32],
    )
    assert_same_rows(search_result, broadcast_result)
    tied_row = search_result.to_pandas().set_index("cliente_id").loc["twin"]
    assert (search_result.num_rows, tied_row.cluster_cercano, tied_row.margen) == (
        len(rows),
        60,
        0,
    )
    assert np.isnan(tied_row.margen_relativo)
