"""Executor-side random forest functions: growing subtrees, routing rows to exit nodes, and voting.

A subtree is keyed by its ``cell``: the tree id, followed by the id of each exit node on the path to it.
Every tree needs its own copy of the training rows at its exit nodes, so they are shuffled in compressed blocks.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dunlin.models.tree_pieces import EXIT, SubtreeBuilder, Piece, bootstrap_draws
from dunlin.operators.arrays import from_matrix, register_pickle_by_value, to_matrix
from dunlin.operators.tiles import with_arrays

SUBTREE_SCHEMA = (
    "cell string, tree bigint, level bigint, exits bigint, "
    "feature array<smallint>, threshold array<float>, target array<int>, shares array<float>"
)
PACKED_ROWS_SCHEMA = "cell string, size bigint, width bigint, packed binary"

_SCALAR_COLUMNS = ("id", "label", "copies")


class GrowthConfig(NamedTuple):
    """Tree-growing settings: the class weights, the target maximum rows per exit node, and the forest's seed."""

    class_weights: np.ndarray
    exit_rows: int
    seed: int

    def roots(
        self, batches: Iterator[pa.RecordBatch], trees: int, groups: int
    ) -> Iterator[pa.RecordBatch]:
        """Grow the root subtree of every tree in this partition's ``group``."""
        if batches := list(batches):
            builder = SubtreeBuilder(
                pa.Table.from_batches(batches), self.class_weights, self.exit_rows
            )
            for tree in range(batches[0]["group"][0].as_py(), trees, groups):
                yield _subtree_to_batch(str(tree), builder.grow(self.seed, tree))

    def branch(self, rows: pa.Table) -> pa.Table:
        """Grow the subtree for the exit node that these rows were routed to."""
        cell = rows["cell"][0].as_py()
        subtree = SubtreeBuilder(rows, self.class_weights, self.exit_rows).grow(
            self.seed, _parse_tree_id(cell)
        )
        return pa.Table.from_batches([_subtree_to_batch(cell, subtree)])

    def finish(self, blocks: pa.Table) -> pa.Table:
        """Grow the final subtree on a path from all the compressed blocks for its exit node."""
        rows = pa.Table.from_batches(unpacked(blocks.to_batches()))
        return self.branch(with_arrays(rows, chance=np.ones(len(rows))))

    def to_exits(self, rows: pa.Table, pieces: pa.Table) -> pa.Table | None:
        """Route each tree's bootstrap sample through its subtree into one block per exit reached, keyed by ``cell``."""
        vectors = to_matrix(rows["vector"])
        scalars = np.stack([rows[name].to_numpy() for name in _SCALAR_COLUMNS])
        (ids, _, copies), blocks = scalars, []
        for index, cell in enumerate(_get_cell_keys(pieces)):
            in_bag = np.flatnonzero(
                bootstrap_draws(ids, copies, self.seed, _parse_tree_id(cell))
            )
            for node, row_indices in _group_by_node(
                in_bag, Piece.at(pieces, index).walk(vectors[in_bag])
            ):
                # Column-major order lets the many repeated values compress well.
                packed = pa.compress(
                    scalars[:, row_indices].tobytes()
                    + vectors[row_indices].tobytes("F"),
                    "zstd",
                    True,
                )
                blocks.append(
                    dict(
                        cell=f"{cell}/{node}",
                        size=len(row_indices),
                        width=vectors.shape[1],
                        packed=packed,
                    )
                )
        return pa.Table.from_pylist(blocks) if blocks else None


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each block into a record batch of training rows."""
    for batch in batches:
        for block in batch.to_pylist():
            size, width = block["size"], block["width"]
            buffer = pa.decompress(
                block["packed"], size * (8 * len(_SCALAR_COLUMNS) + 4 * width), "zstd"
            )
            scalars = np.frombuffer(
                buffer, np.int64, len(_SCALAR_COLUMNS) * size
            ).reshape(-1, size)
            vectors = (
                np.frombuffer(buffer, np.float32, offset=scalars.nbytes)
                .reshape(width, size)
                .T
            )
            other_columns = {
                "vector": from_matrix(vectors),
                "cell": pa.repeat(block["cell"], size),
            }
            yield pa.record_batch(dict(zip(_SCALAR_COLUMNS, scalars)) | other_columns)


def vote(rows: pa.Table, pieces: pa.Table, classes: int) -> pa.Table:
    """Return each row's ``votes`` from the leaves it reaches, plus a copy keyed by ``cell`` for each exit reached."""
    vectors = to_matrix(rows["vector"])
    votes = np.zeros((len(rows), classes))
    forwarded = []
    for index, cell in enumerate(_get_cell_keys(pieces)):
        subtree = Piece.at(pieces, index)
        end_nodes = subtree.walk(vectors)
        is_exit = subtree.feature[end_nodes] == EXIT
        votes += (
            subtree.shares.reshape(-1, classes)[subtree.target[end_nodes]]
            * ~is_exit[:, None]
        )
        forwarded.append(
            _assign_exit_cells(rows.filter(is_exit), cell, end_nodes[is_exit])
        )
    leaf_votes = pa.table({"id": rows["id"], "votes": from_matrix(votes)}).filter(
        votes.any(axis=1)
    )
    return pa.concat_tables([leaf_votes, *forwarded], promote_options="default")


def vote_in_whole_trees(rows: pa.Table, pieces: pa.Table, classes: int) -> pa.Table:
    """Return each row's ``votes`` from complete trees, whose subtrees are all in ``pieces``, keyed by ``name``."""
    vectors = to_matrix(rows["vector"])
    votes = np.zeros((len(rows), classes))
    index_by_name = {
        name: index for index, name in enumerate(pieces["name"].to_pylist())
    }
    all_indices = np.arange(len(rows))
    pending = [(name, all_indices) for name in sorted(index_by_name) if "/" not in name]
    while pending:
        cell, row_indices = pending.pop()
        # An exit node that no row of the tree's bootstrap sample reached has no subtree, and contributes no vote.
        if cell in index_by_name:
            subtree = Piece.at(pieces, index_by_name[cell])
            end_nodes = subtree.walk(
                vectors if row_indices is all_indices else vectors[row_indices]
            )
            is_exit = subtree.feature[end_nodes] == EXIT
            votes[row_indices[~is_exit]] += subtree.shares.reshape(-1, classes)[
                subtree.target[end_nodes[~is_exit]]
            ]
            pending += [
                (f"{cell}/{node}", indices)
                for node, indices in _group_by_node(
                    row_indices[is_exit], end_nodes[is_exit]
                )
            ]
    return pa.table({"id": rows["id"], "votes": from_matrix(votes)}).filter(
        votes.any(axis=1)
    )


def _group_by_node(
    row_indices: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = nodes.argsort(kind="stable")
    unique_nodes, offsets = np.unique(nodes[order], return_index=True)
    return zip(unique_nodes.tolist(), np.split(row_indices[order], offsets[1:]))


def _get_cell_keys(pieces: pa.Table) -> list[str]:
    """Return each subtree's own key. Roots use their tree id, as their ``cell`` holds the group's join key."""
    metadata = pieces.select(["cell", "tree", "level"]).to_pylist()
    return [
        subtree["cell"] if subtree["level"] else str(subtree["tree"])
        for subtree in metadata
    ]


def _parse_tree_id(cell: str) -> int:
    return int(cell.partition("/")[0])


def _assign_exit_cells(rows: pa.Table, cell: str, exit_nodes: np.ndarray) -> pa.Table:
    return with_arrays(
        rows,
        cell=pc.binary_join_element_wise(
            cell, pa.array(exit_nodes).cast(pa.string()), "/"
        ),
    )


def _subtree_to_batch(cell: str, subtree: Piece) -> pa.RecordBatch:
    num_exits = int((subtree.feature == EXIT).sum())
    metadata = {
        "cell": cell,
        "tree": _parse_tree_id(cell),
        "level": cell.count("/"),
        "exits": num_exits,
    }
    arrays = {
        name: from_matrix(values[None]) for name, values in subtree._asdict().items()
    }
    return pa.record_batch({name: [value] for name, value in metadata.items()} | arrays)


register_pickle_by_value(__name__)
