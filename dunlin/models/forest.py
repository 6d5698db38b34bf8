"""A random forest of fully grown trees, with no limit on depth or leaf count.

Such a forest is about as large as its training data, so it is stored as a DataFrame, one subtree (``Piece``) per row,
and never collected to the driver. A node whose rows fit in a task's memory is grown to its leaves in that task. For a
larger node, the upper splits are fitted on a sample that does fit; all of the node's rows are then routed to that
subtree's exit nodes, and a child subtree is grown for each exit.
Scoring replicates whole trees to slices of the rows, or routes rows level by level if a tree is larger than a slice.
Trees are processed in groups, which share one copy of the rows at the root level.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.defaults import SEED
from dunlin.functions.common import deterministic_uniform_sql
from dunlin.models import forest_tasks
from dunlin.models.classifier import Classifier
from dunlin.models.forest_tasks import PACKED_ROWS_SCHEMA, SUBTREE_SCHEMA, GrowthConfig
from dunlin.models.training import TrainingSet
from dunlin.models.tree_pieces import MAX_ROWS
from dunlin.operators.frames import (
    join_lookup,
    get_shuffle_partitions,
    broadcast_if_small,
    union_by_name,
    summarise,
    with_sql,
)
from dunlin.operators.tiles import in_tiles
from dunlin.sources.workspace import passing_pins, pin, settle

NUM_TREES = 200
TASK_MEMORY_MB = 256.0
TREES_PER_GROUP = 25

# Task memory per feature of each training row: the value, its rank, and its share of the sort keys.
_BYTES_PER_INPUT = 20
_MIN_TASK_ROWS = 128
_ROW_SCHEMA = "id bigint, vector array<float>"
_TRAIN_ROW_SCHEMA = (
    "id bigint, label bigint, copies bigint, vector array<float>, cell string"
)
_PIECE_BYTES = "10L * size(feature) + 4L * size(shares)"


@dataclass(frozen=True)
class ForestModel(Classifier):
    """A fitted forest of ``trees`` trees, stored as subtrees in ``pieces``.

    A root-to-leaf path crosses at most ``levels`` subtrees, each grown on up to about ``task_rows`` rows.
    """

    pieces: DataFrame
    trees: int
    levels: int
    task_rows: int
    group_trees: int

    def votes(self, rows: DataFrame) -> DataFrame:
        """Sum the leaf class proportions into ``votes`` for materialized rows of ``id`` and ``vector``."""
        trees_per_tile = self._whole_trees_at_once() if self.levels > 1 else 0
        partial_votes = (
            self._cast_by_trees(rows, trees_per_tile)
            if trees_per_tile
            else self._cast_by_pieces(rows)
        )
        totals = ", ".join(f"sum(votes[{index}])" for index in range(len(self.classes)))
        return summarise(partial_votes, "id", votes=f"array({totals})")

    def _whole_trees_at_once(self) -> int:
        """Return the trees per tile, or 0 if copying a tree per slice costs more than copying the rows per tree."""
        (max_tree_bytes,) = (
            summarise(self.pieces, "tree", bytes=f"sum({_PIECE_BYTES})")
            .agg(F.max("bytes"))
            .first()
        )
        slice_bytes = 4 * len(self.preprocessing.inputs()) * self.task_rows
        return (
            min(2 * slice_bytes // max_tree_bytes, self.group_trees)
            if max_tree_bytes <= slice_bytes
            else 0
        )

    def _cast_by_trees(self, rows: DataFrame, at_once: int) -> DataFrame:
        groups = math.ceil(self.trees / at_once)
        subtrees = with_sql(self.pieces, name="cell", cell=f"string(tree % {groups})")
        vote_fn = partial(forest_tasks.vote_in_whole_trees, classes=len(self.classes))
        return in_tiles(
            _replicate_per_group(rows, groups),
            subtrees,
            vote_fn,
            "id bigint, votes array<double>",
            self.task_rows,
        )

    def _cast_by_pieces(self, rows: DataFrame) -> DataFrame:
        groups = math.ceil(self.trees / self.group_trees)
        pending_rows = _replicate_per_group(rows, groups)
        level_votes = []
        vote_fn = partial(forest_tasks.vote, classes=len(self.classes))
        for level in range(self.levels):
            subtrees = self.pieces.filter(f"level = {level}")
            if level == 0:
                subtrees = with_sql(subtrees, cell=f"string(tree % {groups})")
            # A tile emits a row once for every tree in which it reaches an exit node.
            rows_per_tile = (
                self.task_rows
                // (self.group_trees if level == 0 < self.levels - 1 else 4)
                + 1
            )
            routed = in_tiles(
                pending_rows,
                subtrees,
                vote_fn,
                f"{_ROW_SCHEMA}, cell string, votes array<double>",
                rows_per_tile,
            )
            if level < self.levels - 1:
                routed = pin(routed)
            level_votes.append(routed.filter("cell IS NULL"))
            pending_rows = routed.filter("cell IS NOT NULL").drop("votes")
        return union_by_name(*level_votes)

    def _with_odds(self, rows: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        inputs = self.preprocessing.vector().cast("array<float>")
        indexed = pin(
            rows.withColumns(
                {"_row": F.monotonically_increasing_id(), "_vector": inputs}
            )
        )
        votes = self.votes(indexed.selectExpr("_row AS id", "_vector AS vector")).toDF(
            "_row", "_votes"
        )
        return indexed.join(votes, "_row"), [
            f"_votes[{index}]" for index in range(len(self.classes))
        ]


def fit_forest(
    training: TrainingSet,
    trees: int = NUM_TREES,
    memory_mb: float = TASK_MEMORY_MB,
    group_trees: int = TREES_PER_GROUP,
    seed: int = SEED,
) -> ForestModel:
    """Grow every tree on its own bootstrap sample of all training rows, with balanced class weights.

    ``memory_mb`` is the memory budget per task, which sets how many rows a subtree is grown on: about a thousand per
    megabyte. The result is independent of partitioning, and of ``group_trees`` as long as each tree is one subtree.
    """
    row_bytes = _BYTES_PER_INPUT * len(training.preprocessing.inputs())
    task_rows = min(max(int(memory_mb * 2**20 / row_bytes), _MIN_TASK_ROWS), MAX_ROWS)
    config = GrowthConfig(
        np.array(list(training.class_weights.values())), task_rows // 2, seed
    )
    inputs = training.vectors().selectExpr(
        "CAST(vector AS array<float>)", "bigint(label)"
    )
    rows = pin(
        with_sql(
            summarise(inputs, "vector", "label", copies="count(*)"),
            id="xxhash64(vector, label)",
        )
    )

    groups = math.ceil(trees / group_trees)
    root_rows = with_sql(
        _with_sampling_probability(with_sql(rows, cell="''"), task_rows),
        group=f"explode(sequence(0, {groups - 1}))",
    )
    samples = root_rows.filter(
        f"{deterministic_uniform_sql('id', 'group')} < chance"
    ).repartitionById(groups, "group")
    roots = pin(
        samples.mapInArrow(
            partial(config.roots, trees=trees, groups=groups), SUBTREE_SCHEMA
        )
    )
    unfinished_groups = sorted(
        {
            tree % groups
            for (tree,) in roots.filter("exits > 0").select("tree").collect()
        }
    )
    lower_levels = [
        list(
            _grow_lower_levels(
                rows, roots.filter(f"tree % {groups} = {n}"), config, task_rows
            )
        )
        for n in unfinished_groups
    ]
    return ForestModel(
        training.version("random_forest", (trees, task_rows, group_trees, seed)),
        training.classes,
        training.preprocessing,
        pieces=union_by_name(
            roots, *(level for levels in lower_levels for level in levels)
        ),
        trees=trees,
        levels=1 + max(map(len, lower_levels), default=0),
        task_rows=task_rows,
        group_trees=group_trees,
    )


def _replicate_per_group(rows: DataFrame, groups: int) -> DataFrame:
    return with_sql(
        rows, cell=f"explode(transform(sequence(0, {groups - 1}), n -> string(n)))"
    )


def _grow_lower_levels(
    rows: DataFrame, roots: DataFrame, config: GrowthConfig, task_rows: int
) -> Iterator[DataFrame]:
    """Yield the subtrees below one group's roots, level by level. Temporary row copies are released at the end."""
    pending_rows = with_sql(rows, cell="''")
    parents = with_sql(roots.filter("exits > 0"), cell="''")
    rows_per_tile = task_rows // parents.count() + 1
    with passing_pins() as materialize:
        while not parents.isEmpty():
            blocks = materialize(
                in_tiles(
                    pending_rows,
                    parents,
                    config.to_exits,
                    PACKED_ROWS_SCHEMA,
                    rows_per_tile,
                )
            )
            cell_sizes = summarise(blocks, "cell", n="sum(size)")
            oversized_cells = broadcast_if_small(
                materialize(cell_sizes.filter(f"n > {task_rows}").select("cell"))
            )
            # Fix the partition count, because a compressed block takes far more work than its byte size suggests.
            small_cell_blocks = blocks.join(
                oversized_cells, "cell", "left_anti"
            ).repartition(4 * get_shuffle_partitions(rows.sparkSession), "cell")
            subtrees = small_cell_blocks.groupBy("cell").applyInArrow(
                lambda table: config.finish(table), SUBTREE_SCHEMA
            )
            if not oversized_cells.isEmpty():
                pending_rows = materialize(
                    blocks.join(oversized_cells, "cell").mapInArrow(
                        forest_tasks.unpacked, _TRAIN_ROW_SCHEMA
                    )
                )
                samples = _with_sampling_probability(pending_rows, task_rows).filter(
                    f"{deterministic_uniform_sql('id', 'cell')} < chance"
                )
                subtrees = union_by_name(
                    subtrees,
                    samples.groupBy("cell").applyInArrow(
                        lambda table: config.branch(table), SUBTREE_SCHEMA
                    ),
                )
            subtrees = settle(subtrees)
            yield subtrees
            parents, rows_per_tile = subtrees.filter("exits > 0"), task_rows


def _with_sampling_probability(rows: DataFrame, task_rows: int) -> DataFrame:
    """Add the sampling probability ``chance``: 1 if the cell fits in a task, else based on an equal quota per label."""
    cell_window = "OVER (PARTITION BY cell)"
    probability_sql = f"if(sum(n) {cell_window} <= {task_rows}, 1, least({task_rows} / count(*) {cell_window} / n, 1))"
    probabilities = with_sql(
        summarise(rows, "cell", "label", n="count(*)"), chance=probability_sql
    ).drop("n")
    return join_lookup(rows, probabilities, "cell", "label", how="inner")
