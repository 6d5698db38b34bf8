"""Test that the random forest builds fully grown Gini trees, however they are split into groups and subtrees."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from dunlin.models.forest import fit_forest
from dunlin.models.registry import load_model, save_model
from dunlin.models.training import TRAIN, TrainingSet, labelled_rows
from dunlin.models.tree_pieces import EXIT, LEAF, SubtreeBuilder, bootstrap_draws
from dunlin.operators.arrays import from_matrix
from dunlin.operators.frames import run_concurrently
from dunlin.sources.store import Store
from dunlin.sources.workspace import pin
from tests.support import records


@pytest.fixture(scope="module")
def training(spark, sample):
    return TrainingSet(labelled_rows(spark, sample).filter(TRAIN))


@pytest.fixture(scope="module")
def rows(training):
    vectors_df = training.vectors().selectExpr(
        "CAST(vector AS array<float>)", "bigint(label)"
    )
    return pin(
        vectors_df.groupBy("vector", "label")
        .count()
        .selectExpr("*", "xxhash64(vector, label) AS id")
    )


def get_leaf_probabilities(subtrees, tree_id, vector, classes=4):
    """Traverse one tree node by node and return the class probabilities of the leaf that ``vector`` reaches."""
    subtree_id, node = str(tree_id), 0
    while (feature := subtrees[subtree_id]["feature"][node]) != LEAF:
        if feature == EXIT:
            subtree_id, node = f"{subtree_id}/{node}", 0
        else:
            node = subtrees[subtree_id]["target"][node] + (
                vector[feature] > subtrees[subtree_id]["threshold"][node]
            )
    return np.reshape(subtrees[subtree_id]["shares"], (-1, classes))[
        subtrees[subtree_id]["target"][node]
    ]


def collect_votes(forest, df):
    return {
        row["id"]: row["votes"]
        for row in records(forest.votes(df.select("id", "vector")))
    }


def collect_subtrees(forest):
    return {subtree["cell"]: subtree for subtree in records(forest.pieces)}


def test_bootstrap_draws_are_poisson_and_uncorrelated_across_trees():
    ids = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    row_counts = np.tile([1, 3, 10**6], 20_000)
    first_draws, second_draws = (
        bootstrap_draws(ids, row_counts, 42, tree_id).reshape(-1, 3)
        for tree_id in (0, 1)
    )
    assert first_draws.mean(axis=0) == pytest.approx(row_counts[:3], rel=0.02)
    assert first_draws.var(axis=0) == pytest.approx(row_counts[:3], rel=0.05)
    assert (first_draws[:, 0] == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert abs(np.corrcoef(first_draws[:, 0], second_draws[:, 0])[0, 1]) < 0.03


def test_split_thresholds_minimize_gini_and_leaves_are_pure_unless_inseparable():
    rng = np.random.default_rng(1)
    class_weights = np.array([0.5, 1.0, 3.0])
    vectors = rng.integers(0, [12, 12, 2, 1, 1], (400, 5)).astype(np.float32)
    labels = rng.integers(0, 3, 400)
    ids = np.arange(400)
    row_counts = rng.integers(1, 3, 400)
    table = pa.table(
        dict(
            id=ids,
            vector=from_matrix(vectors),
            label=labels,
            copies=row_counts,
            chance=np.ones(400),
        )
    )
    subtree = SubtreeBuilder(table, class_weights, exit_rows=0).grow(seed=7, tree=0)
    draws = bootstrap_draws(ids, row_counts, 7, 0)

    def weighted_class_counts(indices):
        return np.bincount(labels[indices], draws[indices], 3) * class_weights

    def split_impurity(indices, goes_right):
        child_counts = weighted_class_counts(
            indices[goes_right]
        ), weighted_class_counts(indices[~goes_right])
        return sum(
            counts.sum() - counts @ counts / counts.sum() for counts in child_counts
        )

    queue = [(0, np.flatnonzero(draws))]
    for node, indices in queue:
        if subtree.feature[node] == LEAF:
            assert (
                len(set(labels[indices])) == 1
                or len(np.unique(vectors[indices], axis=0)) == 1
            )
            assert subtree.shares.reshape(-1, 3)[subtree.target[node]] == pytest.approx(
                weighted_class_counts(indices) / weighted_class_counts(indices).sum()
            )
        else:
            values = vectors[indices, subtree.feature[node]]
            goes_right = values > subtree.threshold[node]
            min_impurity = min(
                split_impurity(indices, values > threshold)
                for threshold in np.unique(values)[:-1]
            )
            assert len(set(labels[indices])) > 1 and split_impurity(
                indices, goes_right
            ) == pytest.approx(min_impurity)
            queue += [
                (subtree.target[node], indices[~goes_right]),
                (subtree.target[node] + 1, indices[goes_right]),
            ]
    assert len(queue) == len(subtree.feature)


def test_tree_depth_is_unbounded():
    vectors = np.arange(200, dtype=np.float32)[:, None]
    labels = np.arange(200) % 2
    table = pa.table(
        {"id": range(200), "vector": from_matrix(vectors), "label": labels}
    )
    table = table.append_column("copies", [[10**6] * 200]).append_column(
        "chance", [[1.0] * 200]
    )
    subtree = SubtreeBuilder(table, np.ones(2), exit_rows=0).grow(seed=0, tree=0)
    depths = {0: 0}
    for node in np.flatnonzero(subtree.feature != LEAF):
        depths |= dict.fromkeys(
            (subtree.target[node], subtree.target[node] + 1), depths[node] + 1
        )
    assert (
        max(depths.values()) > 100
        and subtree.target[subtree.walk(vectors)].tolist() == labels.tolist()
    )


def test_votes_are_independent_of_tree_group_size(spark, training, rows):
    default_forest, grouped_forest = run_concurrently(
        spark,
        lambda: fit_forest(training, 12),
        lambda: fit_forest(training, 12, group_trees=5),
    )
    subtrees = collect_subtrees(default_forest)
    assert subtrees == collect_subtrees(grouped_forest) and default_forest.levels == 1
    expected = {
        row["id"]: sum(
            get_leaf_probabilities(subtrees, tree_id, row["vector"])
            for tree_id in range(12)
        ).tolist()
        for row in records(rows)
    }
    assert (
        collect_votes(grouped_forest, rows)
        == collect_votes(default_forest, rows)
        == collect_votes(replace(default_forest, group_trees=1), rows)
        == expected
    )


def test_trees_exceeding_task_memory_are_trained_saved_and_scored_as_subtrees(
    spark, training, rows, tmp_path
):
    store = Store(spark, tmp_path)
    with store.release() as release:
        save_model(
            release, fit_forest(training, trees=4, memory_mb=0.12, group_trees=2)
        )
    forest = load_model(store)
    subtrees = collect_subtrees(forest)
    collected_rows = records(rows)
    assert (
        forest.levels > 1
        and max(len(subtree["feature"]) for subtree in subtrees.values())
        < 2 * forest.task_rows
    )
    probabilities = np.array(
        [
            [
                get_leaf_probabilities(subtrees, tree_id, row["vector"])
                for row in collected_rows
            ]
            for tree_id in range(4)
        ]
    )
    assert collect_votes(forest, rows) == {
        row["id"]: total.tolist()
        for row, total in zip(collected_rows, probabilities.sum(axis=0))
    }

    ids, labels, row_counts = (
        np.array([row[name] for row in collected_rows])
        for name in ("id", "label", "count")
    )
    _, vector_ids, vector_counts = np.unique(
        [row["vector"] for row in collected_rows],
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    for tree_id in range(4):
        is_unique_in_bag = (bootstrap_draws(ids, row_counts, 42, tree_id) > 0) & (
            vector_counts[vector_ids] == 1
        )
        assert (
            probabilities[tree_id, is_unique_in_bag, labels[is_unique_in_bag]] == 1
        ).all()
