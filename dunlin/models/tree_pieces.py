"""Build and traverse a *piece* of a decision tree: the subtree that can be fitted from the rows in one task.

A subtree fitted on all rows of its root node ends in leaves. One fitted on a sample ends in *exit* nodes, where further
subtrees continue. Both are built breadth-first, with array operations vectorized across all nodes of a level.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dunlin.operators.arrays import register_pickle_by_value, to_matrix

LEAF, EXIT = -1, -2
MAX_ROWS = 2**20

# Bit width of each field in the packed sort key: node index, value rank and row index.
_BITS = 21
# Minimum number of sampled rows needed to choose a split for the full data they represent.
_MIN_SAMPLE_SIZE = 16


class Piece(NamedTuple):
    """A subtree stored as arrays. ``feature`` holds each node's split feature, or ``LEAF`` or ``EXIT``.

    Values above ``threshold`` go to node ``target + 1``, the rest to node ``target``. For a leaf, ``target`` is its row
    in ``shares``, a flattened row-major matrix of class probabilities whose first rows represent the pure leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    target: np.ndarray
    shares: np.ndarray

    @classmethod
    def at(cls, table: pa.Table, row_index: int) -> "Piece":
        """Read the subtree stored in one row of an Arrow table."""
        return cls(*(table[name][row_index].values.to_numpy() for name in cls._fields))

    def walk(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the leaf or exit node that each vector reaches."""
        leaves = np.zeros(len(vectors), np.int32)
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int32)
        while (is_internal := self.feature[nodes] >= 0).any():
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            leaves[rows] = nodes = self.target[nodes] + (
                vectors[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return leaves


def bootstrap_draws(
    ids: np.ndarray, copies: np.ndarray, seed: int, tree: int
) -> np.ndarray:
    """Return each distinct row's bootstrap count for a tree: Poisson with mean ``copies``, identical across tasks."""
    hashes = ids.view(np.uint64) + np.random.SeedSequence([seed, tree]).generate_state(
        1, np.uint64
    )
    # Mixing steps from the SplitMix64 finalizer.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> shift) * np.uint64(factor)
    uniform = (hashes >> 11) / 2**53
    draws = np.empty(len(ids), np.int64)
    for mean in np.unique(copies).tolist():
        margin = 10 * math.isqrt(mean) + 10
        support = np.arange(max(mean - margin, 0), mean + margin)
        log_probs = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
        draws[copies == mean] = support[
            np.searchsorted(cumulative, uniform[copies == mean] * cumulative[-1])
        ]
    return draws


class SubtreeBuilder:
    """Build subtrees from a task's rows: ``id``, ``vector``, ``label``, ``copies`` and ``chance`` (sampling rate)."""

    def __init__(self, rows: pa.Table, class_weights: np.ndarray, exit_rows: int):
        rows = rows.sort_by("id")
        self._ids, self._labels, self._copies = (
            rows[name].to_numpy() for name in ("id", "label", "copies")
        )
        self._vectors = to_matrix(rows["vector"])
        self._stands_for = 1 / rows["chance"].to_numpy()
        self._weights = class_weights.copy()
        self._exit_rows = exit_rows
        self._weights[self._labels] = class_weights[self._labels] * self._stands_for
        ranks = [
            np.unique(column, return_inverse=True)[1].astype(np.int32)
            for column in self._vectors.T
        ]
        self._ranks = np.column_stack(ranks)
        self._kinds = np.unique(
            self._ranks.view(f"V{4 * len(ranks)}").ravel(), return_inverse=True
        )[1]

    def grow(self, seed: int, tree: int) -> Piece:
        """Split by Gini impurity on sqrt(num_features) random features until nodes are pure, inseparable or exits."""
        draws = bootstrap_draws(self._ids, self._copies, seed, tree)
        draws = (draws if draws.any() else self._copies).astype(float)
        rng = np.random.default_rng([seed, tree, len(draws), abs(int(self._ids[0]))])
        rows, num_classes, is_sample = (
            np.flatnonzero(draws),
            len(self._weights),
            (self._stands_for > 1).any(),
        )
        feature, threshold, target = (
            np.zeros(2 * len(rows), dtype) for dtype in (np.int16, np.float32, np.int32)
        )
        # `nodes` maps each row to an active node; `node_ids` maps each active node to its index in the subtree.
        nodes = np.zeros_like(rows)
        node_ids = np.array([0])
        num_nodes = 1
        leaf_probs = [np.eye(num_classes)]
        while True:
            bins = self._labels[rows] * len(node_ids) + nodes
            class_counts = np.bincount(
                bins, draws[rows], num_classes * len(node_ids)
            ).reshape(num_classes, -1)
            is_pure = (class_counts > 0).sum(axis=0) == 1
            is_terminal = is_pure | ~self._are_separable(rows, nodes, len(node_ids))
            if is_sample and num_nodes > 1:
                fits_in_task = (
                    np.bincount(nodes, self._stands_for[rows]) <= self._exit_rows
                )
                is_terminal |= fits_in_task | (np.bincount(nodes) < _MIN_SAMPLE_SIZE)
                feature[node_ids[is_terminal]] = EXIT
            else:
                feature[node_ids[is_terminal]], target[node_ids[is_pure]] = (
                    LEAF,
                    class_counts[:, is_pure].argmax(axis=0),
                )
                impure_counts = (
                    class_counts[:, is_terminal & ~is_pure].T * self._weights
                )
                target[node_ids[is_terminal & ~is_pure]] = sum(
                    map(len, leaf_probs)
                ) + np.arange(len(impure_counts))
                leaf_probs.append(
                    impure_counts / impure_counts.sum(axis=1, keepdims=True)
                )
            if is_terminal.all():
                flat_probs = np.vstack(leaf_probs, dtype=np.float32).ravel()
                return Piece(
                    feature[:num_nodes],
                    threshold[:num_nodes],
                    target[:num_nodes],
                    flat_probs,
                )

            is_active = ~is_terminal[nodes]
            rows, nodes, node_ids = (
                rows[is_active],
                (np.cumsum(~is_terminal) - 1)[nodes[is_active]],
                node_ids[~is_terminal],
            )
            best_features, best_thresholds = self._best_splits(
                rows, nodes, draws, class_counts[:, ~is_terminal], rng
            )
            # A node whose candidate features were all constant stays active and resamples features on the next level.
            has_split = best_thresholds < np.inf
            left_ids = num_nodes + 2 * np.arange(has_split.sum())
            feature[node_ids], threshold[node_ids], target[node_ids[has_split]] = (
                best_features,
                best_thresholds,
                left_ids,
            )
            offsets = np.cumsum(1 + has_split) - 1 - has_split
            nodes = offsets[nodes] + (
                self._vectors[rows, best_features[nodes]] > best_thresholds[nodes]
            )
            node_ids = np.repeat(node_ids, 1 + has_split)
            num_nodes = num_nodes + 2 * len(left_ids)
            node_ids[offsets[has_split]], node_ids[offsets[has_split] + 1] = (
                left_ids,
                left_ids + 1,
            )

    def _are_separable(
        self, rows: np.ndarray, nodes: np.ndarray, count: int
    ) -> np.ndarray:
        vector_ids = self._kinds[rows]
        reference_ids = np.empty(count, np.int64)
        reference_ids[nodes] = vector_ids
        return (
            np.bincount(nodes[vector_ids != reference_ids[nodes]], minlength=count) > 0
        )

    def _best_splits(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        draws: np.ndarray,
        class_counts: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's lowest-impurity split feature and threshold. The threshold is infinite if none is found."""
        (num_classes, num_nodes), num_features = (
            class_counts.shape,
            self._ranks.shape[1],
        )
        candidates = (
            rng.random((num_nodes, num_features))
            .argsort(axis=1)[:, : math.isqrt(num_features)]
            .T
        )
        keys = (
            self._ranks.take(candidates[:, nodes] + rows * num_features).astype(
                np.int64
            )
            << _BITS
        )
        keys |= nodes << 2 * _BITS | rows
        keys.sort(axis=1)

        # A run is a node's rows that share the same value of a candidate feature. Split points lie between runs.
        sorted_rows = keys.ravel() & (1 << _BITS) - 1
        is_run_start = np.diff(keys >> _BITS, prepend=-1).ravel() != 0
        run_starts = np.flatnonzero(is_run_start)
        bins = self._labels[sorted_rows] * len(run_starts) + (
            np.cumsum(is_run_start) - 1
        )
        cum_counts = (
            np.bincount(bins, draws[sorted_rows], num_classes * len(run_starts))
            .reshape(num_classes, -1)
            .cumsum(axis=1)
        )
        candidate_idx = run_starts // len(rows)
        node_idx = keys.ravel()[run_starts] >> 2 * _BITS
        cuts = np.flatnonzero(np.diff(candidate_idx * num_nodes + node_idx) == 0)
        candidate_idx = candidate_idx[cuts]
        node_idx = node_idx[cuts]
        right = np.tile(class_counts, len(candidates)).cumsum(axis=1).take(
            candidate_idx * num_nodes + node_idx, 1
        ) - cum_counts.take(cuts, 1)
        left = class_counts.take(node_idx, 1) - right
        purity = sum(
            self._weights**2 @ side**2 / (self._weights @ side)
            for side in (left, right)
        )

        max_purity, best_idx = np.zeros(num_nodes), np.full(num_nodes, -1)
        np.maximum.at(max_purity, node_idx, purity)
        tied_idx = np.flatnonzero(purity == max_purity[node_idx])
        np.maximum.at(best_idx, node_idx[tied_idx], tied_idx)
        split_nodes, best_idx = np.flatnonzero(best_idx >= 0), best_idx[best_idx >= 0]
        best_features = np.zeros(num_nodes, int)
        best_thresholds = np.full(num_nodes, np.inf, np.float32)
        best_features[split_nodes] = candidates[candidate_idx[best_idx], split_nodes]
        lower, upper = (
            self._vectors[
                sorted_rows[run_starts[cuts[best_idx] + side]],
                best_features[split_nodes],
            ]
            for side in (0, 1)
        )
        best_thresholds[split_nodes] = np.where(
            lower / 2 + upper / 2 < upper, lower / 2 + upper / 2, lower
        )
        return best_features, best_thresholds


register_pickle_by_value(__name__)
