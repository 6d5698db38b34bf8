"""Exact DBSCAN for several parameter settings at once, without shuffling point pairs.

Identical points are deduplicated into weighted nodes and indexed in a metric tree. With a small radius, the tree prunes
most blocks. With a large radius it cannot, but few nodes need to search beyond their own block:

- A node with enough neighbours in its own block is a core point and needs no further counting.
- Core points are first linked within each block, and within a bounded sample of each ancestor cell, which connects the
  dense regions. Each core point then searches only the cells that contain a larger component than its own, so the
  largest component never searches and no component is compared with itself.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from dunlin.errors import InputError
from dunlin.functions.common import deterministic_uniform_sql
from dunlin.operators.arrays import from_matrix, register_pickle_by_value, to_matrix
from dunlin.operators.clustering.components import (
    connected_components,
    find_component_roots,
)
from dunlin.operators.clustering.metric_tree import (
    BLOCK_POINTS,
    SKIP_RADIUS,
    MetricTree,
    NeighbourPairs,
    SearchSpec,
)
from dunlin.operators.frames import join_lookup, union_by_name, summarise, with_sql
from dunlin.operators.ordered import with_row_number
from dunlin.sources.workspace import pin, settle

NOISE = -1

# A component's rank packs its smallest node ID into this many low bits and the logarithm of its size into the high bits.
_NODE_BITS = 44
_NEIGHBOUR_COUNTS_SCHEMA = "node bigint, near array<bigint>, few array<struct<other: bigint, distance: double>>"
_EDGE_SCHEMA = "graph int, node bigint, other bigint"


class DbscanParams(NamedTuple):
    """DBSCAN parameters. A core point has at least ``min_samples`` points, itself included, within ``eps``."""

    eps: float
    min_samples: int


def dbscan(
    points: DataFrame,
    key: str,
    settings: Sequence[DbscanParams],
    block_points: int = BLOCK_POINTS,
    meter: Accumulator | None = None,
) -> DataFrame:
    """Cluster a pinned DataFrame of ``key`` and ``vector`` under each setting and return a pinned result.

    Adds ``node``, an ID shared by identical points and ordered by their smallest key, and the arrays ``core`` and
    ``labels``, with one element per setting. A label is the cluster's smallest core node, or ``NOISE``. A border point
    takes the smallest label among its core neighbours. ``meter`` counts the distance computations of the searches.
    """
    if any(setting.eps <= 0 for setting in settings):
        raise InputError("The neighbourhood radius must be positive")
    deduplicated = pin(
        summarise(points, "vector", first_key=f"min({key})", weight="count(*)")
    )
    nodes = with_row_number(deduplicated, ["first_key"], name="node")
    tree = MetricTree(
        pin(nodes.selectExpr("'' AS cell", "node", "weight", "vector")),
        block_points,
        meter,
    )
    setting_tuples = [tuple(setting) for setting in settings]
    neighbourhoods = _find_neighbourhoods(tree, setting_tuples)
    is_core_sql = ", ".join(
        f"sum(near[{graph}]) >= {min_samples}"
        for graph, (_, min_samples) in enumerate(setting_tuples)
    )
    flagged_nodes = pin(
        tree.points.join(
            summarise(neighbourhoods, "node", core=f"array({is_core_sql})"), "node"
        )
    )
    clusters = _cluster_core_points(tree, flagged_nodes, setting_tuples)

    non_core = neighbourhoods.join(
        flagged_nodes.filter("array_contains(core, false)").select("node", "core"),
        "node",
    )
    radii_sql = ", ".join(f"{eps}D" for eps, _ in setting_tuples)
    neighbours = non_core.selectExpr("*", "inline(few)").selectExpr(
        "*", f"posexplode(array({radii_sql})) AS (graph, eps)"
    )
    border_edges = neighbours.filter("distance <= eps AND NOT core[graph]").select(
        "graph", "node", "other"
    )
    candidate_labels = union_by_name(
        clusters,
        border_edges.join(
            clusters.withColumnRenamed("node", "other"), ["graph", "other"]
        ),
    )
    labelled = _with_graph_aggregates(
        flagged_nodes, "labels", candidate_labels, "min(root)", len(setting_tuples)
    )
    return pin(
        points.join(labelled.select("vector", "node", "core", "labels"), "vector")
    )


def _find_neighbourhoods(
    tree: MetricTree, settings: list[tuple[float, int]]
) -> DataFrame:
    """Count neighbours per node, searched block and setting (``near``); list them if below the minimum (``few``)."""
    radii = sorted({eps for eps, _ in settings})
    search = SearchSpec(
        _get_query_radius,
        partial(_count_neighbours, settings=settings),
        _NEIGHBOUR_COUNTS_SCHEMA,
        sharp=radii,
    )
    local_counts = pin(
        tree.search_home(
            search, with_sql(tree.points, reach=f"{radii[-1]}D"), tree.points
        )
    )
    if not tree.is_divided:
        return local_counts
    pending_radii_sql = ", ".join(
        f"if(near[{graph}] < {min_samples}, {eps}D, NULL)"
        for graph, (eps, min_samples) in enumerate(settings)
    )
    pending_nodes = local_counts.selectExpr(
        "node", f"array_max(array({pending_radii_sql})) AS reach"
    ).dropna()
    return union_by_name(
        local_counts,
        settle(
            tree.search_abroad(
                search, pin(tree.points.join(pending_nodes, "node")), tree.points
            )
        ),
    )


def _cluster_core_points(
    tree: MetricTree, flagged_nodes: DataFrame, settings: list[tuple[float, int]]
) -> DataFrame:
    """For each setting (``graph``), map each core ``node`` to the smallest core node of its cluster, ``root``."""
    radii = [eps for eps, _ in settings]
    rank_exprs = [f"ranks[{graph}]" for graph in range(len(radii))]
    search = SearchSpec(
        partial(_get_linking_radius, radii=radii),
        partial(_link_core_points, radii=radii),
        _EDGE_SCHEMA,
        rank_exprs,
        set(radii),
    )
    core_nodes = (
        flagged_nodes.selectExpr("node", "posexplode(core) AS (graph, is_core)")
        .filter("is_core")
        .drop("is_core")
    )

    def assign_components(edges: DataFrame) -> DataFrame:
        return pin(
            with_sql(
                core_nodes.join(connected_components(edges), ["graph", "node"], "left"),
                root="nvl(root, node)",
            )
        )

    singletons = with_sql(
        flagged_nodes,
        ranks=f"transform(core, is_core -> if(is_core, node, {NOISE}))",
        cell="explode(path)",
    )
    with_cell_size = join_lookup(
        singletons.filter("array_contains(core, true)"), tree.cells, "cell", how="inner"
    )
    sampled = pin(
        with_cell_size.filter(
            f"{deterministic_uniform_sql('node')} * size < {tree.block_points}"
        ).select("cell", "vector", "ranks")
    )
    components = assign_components(tree.search_home(search, sampled, sampled))
    if not tree.is_divided:
        return components
    with_component_size = join_lookup(
        components,
        summarise(components, "graph", "root", size="count(*)"),
        "graph",
        "root",
    )
    rank_sql = f"min(shiftleft(bigint(1024 * log2(size)), {_NODE_BITS}) + root)"
    ranked = pin(
        _with_graph_aggregates(
            flagged_nodes.select("node", "cell", "path", "vector"),
            "ranks",
            with_component_size,
            rank_sql,
            len(radii),
        )
    )
    cross_block_edges = settle(
        tree.search_abroad(
            search, ranked.filter(f"array_max(ranks) != {NOISE}"), ranked
        )
    )
    return assign_components(
        union_by_name(cross_block_edges, components.withColumnRenamed("root", "other"))
    )


def _with_graph_aggregates(
    nodes: DataFrame, output_col: str, records: DataFrame, agg_sql: str, num_graphs: int
) -> DataFrame:
    """Add an array column with ``agg_sql`` over each node's records per graph, or ``NOISE`` where it has none."""
    agg_exprs = {
        f"_graph{graph}": f"{agg_sql} FILTER (WHERE graph = {graph})"
        for graph in range(num_graphs)
    }
    elements_sql = ", ".join(f"nvl({column}, {NOISE})" for column in agg_exprs)
    joined = nodes.join(summarise(records, "node", **agg_exprs), "node", "left")
    return joined.selectExpr(*nodes.columns, f"array({elements_sql}) AS {output_col}")


def _get_query_radius(seekers: pa.Table, _: np.ndarray) -> np.ndarray:
    return seekers["reach"].to_numpy()[:, None]


def _get_linking_radius(
    seekers: pa.Table, peaks: np.ndarray, radii: Sequence[float]
) -> np.ndarray:
    """Return the largest radius under which each cell has a component ranked higher than the query point's."""
    ranks = to_matrix(seekers["ranks"])[:, None]
    return np.where((ranks != NOISE) & (ranks < peaks), radii, SKIP_RADIUS).max(axis=2)


def _count_neighbours(
    seekers: pa.Table,
    hosts: pa.Table,
    pairs: NeighbourPairs,
    settings: list[tuple[float, int]],
) -> pa.Table:
    (radii, min_samples), weights = (
        np.array(settings).T,
        hosts["weight"].to_numpy()[pairs.hosts],
    )
    counts_by_eps = {
        eps: np.bincount(
            pairs.seekers, weights * (pairs.distances <= eps), len(seekers)
        )
        for eps in set(radii)
    }
    counts = np.column_stack([counts_by_eps[eps] for eps in radii]).astype(np.int64)
    # A potentially non-core node has fewer than min_samples neighbours, so it is cheap to list them all.
    pair_idx = np.flatnonzero(
        pairs.distances
        <= np.where(counts < min_samples, radii, SKIP_RADIUS).max(axis=1)[pairs.seekers]
    )
    pair_idx = pair_idx[pairs.seekers[pair_idx].argsort()]
    fields = {
        "other": hosts["node"].to_numpy()[pairs.hosts[pair_idx]],
        "distance": pairs.distances[pair_idx],
    }
    offsets = np.searchsorted(pairs.seekers[pair_idx], np.arange(len(seekers) + 1))
    neighbour_lists = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    return pa.table(
        {"node": seekers["node"], "near": from_matrix(counts), "few": neighbour_lists}
    ).filter(counts.any(axis=1))


def _link_core_points(
    seekers: pa.Table, hosts: pa.Table, pairs: NeighbourPairs, radii: Sequence[float]
) -> pa.Table:
    """For each graph, return a minimal set of edges between component roots that connects all core neighbours."""
    edges = []
    for graph, ranks in enumerate(
        np.vstack([to_matrix(seekers["ranks"]), to_matrix(hosts["ranks"])]).T
    ):
        components, component_idx = np.unique(ranks, return_inverse=True)
        pair_idx = np.flatnonzero(pairs.distances <= radii[graph])
        src = component_idx[pairs.seekers[pair_idx]]
        dst = component_idx[len(seekers) + pairs.hosts[pair_idx]]
        is_edge = (src < dst) & (components[src] != NOISE)
        roots = components & (1 << _NODE_BITS) - 1
        merged_roots = roots[
            find_component_roots(len(roots), src[is_edge], dst[is_edge])
        ]
        graph_ids = np.full(len(roots), graph)
        edges.append(
            pa.table({"graph": graph_ids, "node": roots, "other": merged_roots}).filter(
                roots != merged_roots
            )
        )
    return pa.concat_tables(edges)


register_pickle_by_value(__name__)
