"""Batched suffix trees for constant-time longest common extension (LCE) queries.

Each sequence's tree is built with Ukkonen's online algorithm (1995). The LCE of two suffixes is the string depth of
their lowest common ancestor, which is the shallowest node on the Euler tour between their leaves (Bender and
Farach-Colton, 2000). Only construction iterates over symbols; the tours and queries are vectorised across all trees.
"""

from collections.abc import Iterator, MutableSequence
from itertools import pairwise

import numpy as np

# Sentinel that terminates every sequence and sorts before all other symbols.
END = 0

_NO_PARENT = -1


class RangeMinimumTable:
    """Sparse table whose row ``k`` holds the minimum of the ``2**k`` values from each index, truncated at the end."""

    def __init__(self, values: np.ndarray, max_range_length: int):
        self.rows = np.empty(
            (max(int(max_range_length), 1).bit_length(), len(values)), np.int32
        )
        self.rows[0] = values
        for level, (prev_row, row) in enumerate(pairwise(self.rows)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=row[:-half])
            row[-half:] = prev_row[-half:]

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range. Ranges must not be empty."""
        levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
        flat_table = self.rows.ravel()
        offsets = levels * self.rows.shape[1]
        return np.minimum(
            flat_table[offsets + starts], flat_table[offsets + stops - (1 << levels)]
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of each value's next smaller or equal value.

        If there is none within the maximum range length, return an index beyond that range.
        """
        values = self.rows[0]
        next_indices = np.arange(1, len(values) + 1)
        ascents = np.flatnonzero(values[1:] > values[:-1])
        thresholds = values[ascents]
        positions = next_indices[ascents]
        for level in reversed(range(len(self.rows))):
            positions += (
                self.rows[level].take(positions, mode="clip") > thresholds
            ) * (1 << level)
        next_indices[ascents] = positions
        return next_indices


class SuffixForest:
    """Suffix trees for the sequences concatenated in ``symbols``, each terminated by ``END``.

    ``ranks`` orders all suffixes by sequence, then lexicographically.
    """

    def __init__(self, symbols: np.ndarray):
        bounds = [0, *(np.flatnonzero(symbols == END) + 1).tolist()]
        self.longest = int(np.diff(bounds).max())
        parents, depths, suffix_starts = _build_forest_arrays(symbols, bounds)
        is_root = parents == _NO_PARENT
        parent_depths = np.where(is_root, 0, depths[parents])
        entry_times, exit_times = _euler_tour(
            parents,
            np.where(is_root, suffix_starts, symbols[suffix_starts + parent_depths]),
        )

        tour_depths = np.empty(2 * len(parents), np.int32)
        tour_depths[entry_times], tour_depths[exit_times] = depths, parent_depths
        is_leaf_entry = np.zeros(len(tour_depths), bool)
        is_leaf_entry[entry_times[: len(symbols)]] = True
        self.ranks = np.cumsum(is_leaf_entry)[entry_times[: len(symbols)]] - 1
        # Queries always run from leaf to leaf, so store only the minimum depth between consecutive leaves.
        self._legs = RangeMinimumTable(
            np.minimum.reduceat(tour_depths, np.flatnonzero(is_leaf_entry)),
            self.longest,
        )

    def common_extensions(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length for each pair of positions, which must be distinct and in the same sequence."""
        ranks = self.ranks[positions]
        other_ranks = self.ranks[other_positions]
        return self._legs.between(
            np.minimum(ranks, other_ranks), np.maximum(ranks, other_ranks)
        )


def build_ukkonen_tree(
    symbols: list[int], parents: MutableSequence[int]
) -> tuple[list[int], list[int]]:
    """Build a suffix tree, filling ``parents`` in place, and return each internal node's depth and suffix start.

    ``parents`` must initially hold two zeros per symbol. Internal nodes are numbered upwards from the root, 0. The leaf
    for the suffix starting at ``i`` is ``~i``, so leaves are indexed from the end. A node's *suffix start* is the
    position of some suffix that passes through it, which gives its edge label. The last symbol must be unique.
    """
    root_children = {}
    children = [root_children]
    depths = [0]
    suffix_starts = [0]
    suffix_links = [0]
    # The last `remainder` suffixes have no leaf yet. The longest of them ends at `active_node` or on an edge below it.
    active_node = remainder = 0
    for end, symbol in enumerate(symbols):
        pending_link = 0
        while remainder:
            suffix = end - remainder
            active_depth = depths[active_node]
            while active_depth < remainder:
                child = children[active_node][symbols[suffix + active_depth]]
                if child < 0 or depths[child] > remainder:
                    break
                active_node, active_depth = child, depths[child]
            if active_depth == remainder:
                if pending_link:
                    suffix_links[pending_link], pending_link = active_node, 0
                if symbol in children[active_node]:
                    break
                children[active_node][symbol], parents[~suffix] = ~suffix, active_node
            else:
                next_symbol = symbols[
                    (~child if child < 0 else suffix_starts[child]) + remainder
                ]
                if next_symbol == symbol:
                    break
                children[active_node][symbols[suffix + active_depth]] = parents[
                    child
                ] = parents[~suffix] = split_node = len(children)
                parents[split_node] = active_node
                children.append({next_symbol: child, symbol: ~suffix})
                depths.append(remainder)
                suffix_starts.append(suffix)
                suffix_links.append(0)
                if pending_link:
                    suffix_links[pending_link] = split_node
                pending_link = split_node
            active_node = suffix_links[active_node]
            remainder = remainder - 1
        if remainder or symbol in root_children:
            remainder += 1
        else:
            root_children[symbol] = ~end
    return depths, suffix_starts


def _build_forest_arrays(
    symbols: np.ndarray, bounds: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent, depth and suffix start of every node: leaves first, by position, then internal nodes."""
    symbol_list = symbols.tolist()
    local_parents = np.zeros(2 * len(symbols), np.int32)
    internal_depths = []
    internal_suffix_starts = []
    internal_counts = []
    for start, stop in pairwise(bounds):
        tree_depths, tree_suffix_starts = build_ukkonen_tree(
            symbol_list[start:stop], memoryview(local_parents)[2 * start : 2 * stop]
        )
        internal_depths += tree_depths
        internal_suffix_starts += tree_suffix_starts
        internal_counts.append(len(tree_depths))

    positions = np.arange(len(symbols))
    lengths = np.diff(bounds)
    roots = np.cumsum(internal_counts) - internal_counts
    leaf_starts, leaf_stops, leaf_roots = (
        np.repeat(values, lengths) for values in (bounds[:-1], bounds[1:], roots)
    )
    internal_starts, internal_roots = (
        np.repeat(values, internal_counts) for values in (bounds[:-1], roots)
    )
    leaf_parents = (
        leaf_roots + local_parents[2 * leaf_stops + ~(positions - leaf_starts)]
    )
    internal_parents = (
        internal_roots
        + local_parents[
            2 * internal_starts + np.arange(len(internal_roots)) - internal_roots
        ]
    )
    parents = len(symbols) + np.concatenate([leaf_parents, internal_parents])
    parents[len(symbols) + roots] = _NO_PARENT
    depths = np.concatenate([leaf_stops - positions, np.fromiter(internal_depths, int)])
    return (
        parents,
        depths,
        np.concatenate(
            [positions, internal_starts + np.fromiter(internal_suffix_starts, int)]
        ),
    )


def _euler_tour(
    parents: np.ndarray, sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's entry and exit time in an Euler tour that visits siblings in ``sort_keys`` order."""
    lifting_levels = list(_iter_binary_lifting_levels(parents))
    subtree_steps = np.full(len(parents), 2)
    for nodes, ancestors in lifting_levels:
        np.add.at(subtree_steps, ancestors, subtree_steps[nodes])

    order = np.argsort(parents << 32 | sort_keys)
    preceding_steps = np.cumsum(subtree_steps[order]) - subtree_steps[order]
    is_first_child = np.diff(parents[order], prepend=_NO_PARENT) != 0
    entry_times = np.empty_like(order)
    entry_times[order] = (
        1 + preceding_steps - np.maximum.accumulate(preceding_steps * is_first_child)
    )
    for nodes, ancestors in lifting_levels:
        entry_times[nodes] += entry_times[ancestors]
    return entry_times - 1, entry_times + subtree_steps - 2


def _iter_binary_lifting_levels(
    parents: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(nodes, ancestors)`` for the nodes that have an ancestor at distance 1, 2, 4 and so on."""
    jump_pointers = parents.copy()
    nodes = np.flatnonzero(parents != _NO_PARENT)
    while len(nodes):
        ancestors = jump_pointers[nodes]
        yield nodes, ancestors
        jump_pointers[nodes] = next_ancestors = jump_pointers[ancestors]
        nodes = nodes[next_ancestors != _NO_PARENT]
