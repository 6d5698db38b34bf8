"""Exact k-nearest-neighbour search on a metric tree, for any number of query points and indexed points.

Uses branch and bound. Each query point first searches the block of a point that is likely to be nearby. The distance
to its k-th nearest neighbour there bounds the search radius, and it then visits only the blocks within that radius.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.operators.arrays import (
    rounding_error_bound,
    register_pickle_by_value,
    to_matrix,
)
from dunlin.operators.clustering.metric_tree import (
    MetricTree,
    NeighbourPairs,
    SearchSpec,
)
from dunlin.operators.frames import join_lookup, union_by_name, summarise, with_sql
from dunlin.sources.workspace import pin


def find_nearest_points(
    tree: MetricTree, seekers: DataFrame, key: str, count: int
) -> DataFrame:
    """Return the ``count`` ``nearest`` points per ``key`` as structs of ``distance`` and ``node``.

    Each query point in ``seekers`` has a unique key, a ``vector``, and a ``start`` node in the tree, which affects only
    the cost of the search. Node IDs are numeric, and ties go to the lower ID. If the tree has fewer than ``count``
    nodes, all of them are returned.
    """
    start_blocks = tree.points.selectExpr(
        "node AS start", "cell", "path", "double('inf') AS reach"
    )
    queries = pin(
        join_lookup(
            seekers.select(key, "vector", "start"), start_blocks, "start", how="inner"
        )
    )
    schema = queries.selectExpr(
        key, "start AS node", "reach AS distance"
    ).schema.toDDL()
    search = SearchSpec(
        _get_query_radius, partial(_select_top_k, key=key, count=count), schema
    )
    neighbours = tree.search_home(search, queries, tree.points)
    if tree.is_divided:
        neighbours = pin(neighbours)
        bounds = summarise(
            neighbours, key, bound=f"if(count(*) = {count}, max(distance), NULL)"
        )
        bounded_queries = pin(
            with_sql(queries.join(bounds, key), reach="nvl(bound, reach)").drop("bound")
        )
        neighbours = union_by_name(
            neighbours, tree.search_abroad(search, bounded_queries, tree.points)
        )
    return summarise(
        neighbours,
        key,
        nearest=f"slice(sort_array(collect_list(struct(distance, node))), 1, {count})",
    )


def _get_query_radius(seekers: pa.Table, peaks: np.ndarray) -> np.ndarray:
    return seekers["reach"].to_numpy()[:, None]


def _select_top_k(
    seekers: pa.Table, hosts: pa.Table, pairs: NeighbourPairs, key: str, count: int
) -> pa.Table:
    query_vectors = to_matrix(seekers["vector"])
    candidate_vectors = to_matrix(hosts["vector"])
    approx_sq_distances = np.full((len(query_vectors), len(candidate_vectors)), np.inf)
    approx_sq_distances[pairs.seekers, pairs.hosts] = pairs.distances**2
    kth = min(count, len(candidate_vectors)) - 1
    tolerance = 2 * (
        rounding_error_bound(query_vectors)
        + rounding_error_bound(candidate_vectors).max()
    )
    rows, columns = np.nonzero(
        np.isfinite(approx_sq_distances)
        & (
            approx_sq_distances
            <= (np.partition(approx_sq_distances, kth)[:, kth] + tolerance)[:, None]
        )
    )

    # Sum in coordinate order so that the distances are bit-identical to those computed in SQL.
    distances = np.sqrt(
        sum(
            (x[rows] - y[columns]) ** 2
            for x, y in zip(query_vectors.T, candidate_vectors.T)
        )
    )
    nodes = hosts["node"].to_numpy()[columns]
    order = np.lexsort((nodes, distances, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    return pa.table(
        {
            key: seekers[key].take(rows[top_k]),
            "node": nodes[top_k],
            "distance": distances[top_k],
        }
    )


register_pickle_by_value(__name__)
