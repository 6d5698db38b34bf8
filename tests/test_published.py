"""Tests for the auxiliary tables that jobs publish alongside their results."""

import pytest
from dunlin.operators.frames import create_small_table
from dunlin.operators.sensitivity import stable_zones
from dunlin.segments.explanations import compute_centroid_distances
from dunlin.segments.space import ClientSpace
from dunlin.sources.store import Store


@pytest.fixture
def published(spark):
    return lambda result, name: Store(spark, result.output_dir).read(name).toArrow()


def test_stable_zone_contains_values_within_tolerance_of_best_score(spark):
    scores = [("c", "0.1", 0.40, 1), ("c", "1", 0.50, 2), ("c", "10", 0.48, 3)]
    scores_df = create_small_table(
        spark, scores, "factor string, valor string, score double, first_id int"
    )
    assert tuple(stable_zones(scores_df, tolerance=0.03).first()) == (
        "c",
        "1 | 10",
        pytest.approx(0.06),
    )


def test_lists_all_centroids_sorted_by_distance(spark):
    rows = [("a", 0.0, 0), ("b", 4.0, 1), ("c", 5.0, 2)]
    clients_df = create_small_table(
        spark, rows, "cliente_id string, x double, cluster int"
    )
    distances_df = compute_centroid_distances(
        ClientSpace(clients_df, ["x"]), clients_df.drop("x")
    )
    assert list(
        map(tuple, distances_df.filter("cliente_id = 'b'").first().distancias)
    ) == [(0, 1), (1, 2), (4, 0)]
