"""Test that the index retrieves all codes within a Hamming radius and nearest-neighbour search has high recall."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlin.llm.neighbours import (
    NUM_SUBSTRINGS,
    MultiIndex,
    IndexShard,
    find_nearest_neighbours,
)
from dunlin.llm.queries import embedding_neighbours
from dunlin.operators.frames import create_small_table
from tests.support import read_rows, sample_dir


def embeddings(spark, rows):
    df = create_small_table(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(("id", "vector", "score", "rank", "shard"), F.lit("extra"))
    )


def compute_recall(result_df, vectors):
    """Return the mean recall@5, asserting that the scores are exact and in descending order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    for query_id, neighbours in (
        result_df.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    ):
        scores = unit_vectors @ unit_vectors[query_id]
        assert (
            neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.to_numpy() == pytest.approx(
            scores[neighbours.vec_id], abs=1e-12
        )
        recalls.append(np.isin(np.argsort(-scores)[1:6], neighbours.vec_id).mean())
    assert len(recalls) == len(vectors[::50])
    return np.mean(recalls)


def test_probing_retrieves_all_codes_within_hamming_radius():
    codes = (
        np.packbits(np.random.default_rng(0).random((5000, 64)) < 0.15, axis=1)
        .view(np.uint64)
        .ravel()
    )
    index, retrieved = MultiIndex(codes), set()
    for flipped_bits in range(5):
        retrieved.update(index.probe(codes[0], flipped_bits).tolist())
        within_radius = np.flatnonzero(
            np.bitwise_count(codes ^ codes[0]) < NUM_SUBSTRINGS * (flipped_bits + 1)
        )
        assert retrieved >= set(within_radius.tolist())
        assert flipped_bits or len(retrieved) < len(codes) / 4


def test_successive_probes_return_each_code_within_radius_exactly_once():
    codes = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    index = MultiIndex(codes)
    retrieved = np.concatenate(
        [index.first_met(codes[0], flipped_bits, 27) for flipped_bits in range(7)]
    )
    assert (
        sorted(retrieved)
        == np.flatnonzero(np.bitwise_count(codes ^ codes[0]) <= 27).tolist()
    )


def test_query_cost_scales_sublinearly_with_index_size(monkeypatch):
    retrieved, original_probe = [], MultiIndex.probe
    monkeypatch.setattr(
        MultiIndex,
        "probe",
        lambda *args: retrieved.append(original_probe(*args)) or retrieved[-1],
    )

    def count_candidates(size):
        rng = np.random.default_rng(2)
        vectors = (
            rng.normal(size=(size // 20, 64)).repeat(20, axis=0)
            + rng.normal(size=(size, 64)) / 8
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        shard = IndexShard(np.arange(size), vectors, sample=2000)
        hits = []
        retrieved.clear()
        for query_id in range(0, 2000, 50):
            neighbour_ids = [
                vec_id
                for vec_id, _ in shard.nearest(
                    query_id, vectors[query_id], 5, recall=0.95
                )
            ]
            hits.append(
                np.isin(np.argsort(-vectors @ vectors[query_id])[1:6], neighbour_ids)
            )
        assert np.mean(hits) >= 0.9
        return sum(map(len, retrieved))

    assert count_candidates(20_000) < 2 * count_candidates(2000)


def test_recall_on_sample_data(spark):
    rows = sorted(
        read_rows(sample_dir("sf0.1"), "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(embedding_neighbours(spark, sample_dir("sf0.1")), vectors) >= 0.9
    )


@pytest.mark.parametrize("width", [8, 200])
def test_recall_on_clustered_vectors_across_multiple_shards(spark, width):
    rng = np.random.default_rng(1)
    centroids = 1 + rng.normal(size=(30, width))
    vectors = (
        centroids[rng.integers(30, size=3000)] + rng.normal(size=(3000, width)) / 2
    )
    df = embeddings(spark, enumerate(vectors * rng.uniform(0.1, 10, (3000, 1))))
    result_df = find_nearest_neighbours(
        df, df.where("vec_id % 50 = 0"), sample=500, components_per_task=1000 * width
    )
    assert compute_recall(result_df, vectors) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, -np.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *((vec_id, [1.0, 0.0]) for vec_id in (9, 8, 7, 7, 7, None)),
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        *enumerate(invalid_vectors, 20),
    ]
    df = embeddings(spark, rows)
    actual = (
        find_nearest_neighbours(df, df.where("vec_id = 8 OR vec_id >= 20"))
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (8, 1, 1, 1.0),
        (8, 2, 7, 1.0),
        (8, 3, 9, 1.0),
        (8, 4, 2, -1.0),
    ]


def test_query_matches_only_vectors_of_same_dimension(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, 0.0, 1.0]),
        (4, [0.0, 0.0, -5.0]),
        (5, [1.0]),
    ]
    df = embeddings(spark, rows)
    actual = find_nearest_neighbours(df, df.where("vec_id IN (0, 3, 5)")).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 0.0),
        (3, 1, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows)
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )
