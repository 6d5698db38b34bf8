"""Connected components of several graphs at once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.operators.arrays import register_pickle_by_value
from dunlin.operators.frames import join_lookup, union_by_name, summarise
from dunlin.sources.workspace import pin

MAX_EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, max_in_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Given edges (``graph``, ``node``, ``other``), map each node to the smallest node of its component, ``root``.

    Roots themselves are omitted. Uses large-star/small-star contraction (Kiveris et al., 2014), which in practice takes
    a logarithmic number of passes. Once the edge count fits in a task, each graph is solved locally in a single task.
    """
    current_edges = _canonicalize_edges(edges)
    while current_edges.count() > max_in_task:
        if _is_star_forest(current_edges):
            return current_edges.withColumnRenamed("other", "root")
        current_edges = _apply_small_star(_apply_large_star(current_edges))
    return current_edges.groupBy("graph").applyInArrow(
        _solve_components_locally, "graph int, node bigint, root bigint"
    )


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``count`` nodes via the edges between ``src`` and ``dst``."""
    root = np.arange(count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _solve_components_locally(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    graph = np.full(len(nodes), links["graph"][0].as_py(), np.int32)
    return pa.table({"graph": graph, "node": nodes, "root": roots}).filter(
        nodes != roots
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller node, drop self-loops and deduplicate."""
    oriented = edges.selectExpr(
        "graph", "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return pin(oriented.filter("node != other").distinct())


def _apply_large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = summarise(
        links, "graph", "node", lowest="min(other)"
    ).withColumnRenamed("node", "other")
    joined = join_lookup(links, min_neighbours, "graph", "other")
    return _canonicalize_edges(
        joined.selectExpr("graph", "node", "coalesce(lowest, other) AS other")
    )


def _apply_small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(
        links, summarise(links, "graph", "node", lowest="min(other)"), "graph", "node"
    )
    return _canonicalize_edges(
        joined.selectExpr(
            "graph", "if(other = lowest, node, other) AS node", "lowest AS other"
        )
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = union_by_name(
        links.selectExpr("graph", "node", "1 AS down"),
        links.selectExpr("graph", "other AS node", "0 AS down"),
    )
    return (
        summarise(endpoints, "graph", "node", relays="max(down) = 1 AND count(*) > 1")
        .filter("relays")
        .isEmpty()
    )


register_pickle_by_value(__name__)
