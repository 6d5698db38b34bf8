"""Test that trees split into subtrees do not shuffle one record per (training row, tree) pair."""

import numpy as np
import pyarrow as pa
import pytest

from dunlin.models import forest as forests
from dunlin.models.forest_tasks import GrowthConfig, unpacked
from dunlin.models.training import TRAIN, TrainingSet, labelled_rows
from dunlin.models.tree_pieces import Piece, bootstrap_draws
from dunlin.operators.arrays import from_matrix, to_matrix
from dunlin.sources.workspace import pin


def test_in_bag_rows_are_packed_into_one_compact_batch_per_exit_node():
    rng, n_rows = np.random.default_rng(0), 4000
    vectors = rng.integers(0, 4, (n_rows, 40)).astype(np.float32)
    labels = rng.integers(0, 2, n_rows)
    ids = np.arange(n_rows)
    row_counts = np.ones(n_rows, np.int64)
    config = GrowthConfig(np.ones(2), exit_rows=2000, seed=3)
    table = pa.table(
        dict(
            id=ids,
            vector=from_matrix(vectors),
            label=labels,
            copies=row_counts,
            cell=["0"] * n_rows,
        )
    )
    root_subtree = config.branch(table.append_column("chance", [[0.5] * n_rows]))
    packed_batches = config.to_exits(table, root_subtree)
    assert (
        len(packed_batches) == root_subtree["exits"][0].as_py()
        and packed_batches.nbytes < vectors.nbytes / 4
    )

    unpacked_table = pa.Table.from_batches(
        unpacked(packed_batches.to_batches())
    ).sort_by("id")
    in_bag = bootstrap_draws(ids, row_counts, 3, 0) > 0
    assert (
        unpacked_table["id"].to_pylist() == ids[in_bag].tolist()
        and unpacked_table["label"].to_pylist() == labels[in_bag].tolist()
    )
    assert np.array_equal(to_matrix(unpacked_table["vector"]), vectors[in_bag])
    assert unpacked_table["cell"].to_pylist() == [
        f"0/{node}" for node in Piece.at(root_subtree, 0).walk(vectors[in_bag])
    ]


def test_small_trees_are_scored_in_one_pass_and_match_per_subtree_votes(
    spark, sample, monkeypatch
):
    training = TrainingSet(labelled_rows(spark, sample).filter(TRAIN))
    forest = forests.fit_forest(training, trees=3, memory_mb=0.5)
    vectors_df = pin(
        training.vectors().selectExpr(
            "monotonically_increasing_id() AS id", "CAST(vector AS array<float>)"
        )
    )
    in_tiles_calls = []
    original_in_tiles = forests.in_tiles
    monkeypatch.setattr(
        forests,
        "in_tiles",
        lambda *args: in_tiles_calls.append(args) or original_in_tiles(*args),
    )
    full_tree_votes = dict(forest.votes(vectors_df).collect())
    assert forest.levels > 1 and len(in_tiles_calls) == 1

    monkeypatch.setattr(forests, "_PIECE_BYTES", "1000000000L")
    subtree_votes = dict(forest.votes(vectors_df).collect())
    assert (
        len(in_tiles_calls) == 1 + forest.levels
        and full_tree_votes.keys() == subtree_votes.keys()
        and len(full_tree_votes) == training.size
    )
    assert np.array(
        [full_tree_votes[row_id] for row_id in full_tree_votes]
    ) == pytest.approx(np.array([subtree_votes[row_id] for row_id in full_tree_votes]))
