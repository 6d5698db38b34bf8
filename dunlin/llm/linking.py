"""Cluster candidate buckets into connected components of verified pairs, using only DataFrame operations.

A bucket may hold a third of the corpus, so its pairs are never fully enumerated. Its members are first compared with a
single pivot, which connects a group of near duplicates in linear time. Members that are already connected are not
compared, since the result could not change a component. Every other pair is eventually checked, so the components are
exact.
"""

from collections.abc import Callable
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.scratch import Scratch
from dunlin.operators.frames import join_lookup, union_by_name, summarise, with_sql

# At or below this many unresolved pairs per member, comparing them is cheaper than another pivot iteration. The bulk
# threshold applies when the caller can compare large buckets as a whole.
PAIR_THRESHOLD = 8
BULK_PAIR_THRESHOLD = 1024
# Large buckets are spread across tasks in chunks of about this many members.
CHUNK_SIZE = 256

Transform = Callable[[DataFrame], DataFrame]

_IS_LARGE_BUCKET = "size > 32"
_PAIR_EXPRS = (
    "a.node AS node",
    "b.node AS other",
    "a.root AS root",
    "b.root AS other_root",
)


def drop_singleton_buckets(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop postings that are alone in their ``bucket``, as most are, and add the bucket size as ``length``."""
    bucket_sizes = scratch.keep(
        summarise(postings, "bucket", length="count(*)").filter("length > 1")
    )
    return postings.join(bucket_sizes.hint("shuffle_hash"), "bucket")


def cluster_postings(
    postings: DataFrame,
    prefilter: str,
    verify_pairs: Transform,
    scratch: Scratch,
    link_large_buckets: Transform | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each linked ``node`` with the smallest node of its component as ``root``, excluding the roots themselves.

    ``postings`` has the long columns ``bucket`` and ``node``, plus numeric features of the node. Two nodes are linked
    if they share a bucket, the SQL condition ``prefilter`` holds for their features as ``a`` and ``b``, and
    ``verify_pairs``, a filter on rows with ``node`` and ``other``, keeps the pair. Both checks must be symmetric.

    ``link_large_buckets`` optionally handles the large buckets that are still unresolved at the end. It receives their
    members keyed by ``crowd``, and returns the edges (``root``, ``other_root``) that involve a member that is not
    ``settled``, meaning outside its bucket's largest component.

    ``known`` optionally holds previously computed components, with the same schema as the result, to merge into it.
    """
    members = with_sql(postings, root="node")
    node_columns = [name for name in members.columns if name != "bucket"]
    roots = members.select("node", "root").limit(0)
    pair_counts = []
    if known is not None:
        roots, members = known, _update_roots(members, known)
    pair_threshold = BULK_PAIR_THRESHOLD if link_large_buckets else PAIR_THRESHOLD
    for iteration in count():
        members, remaining = scratch.measure(
            join_lookup(
                members,
                _find_unresolved_buckets(members, node_columns, iteration),
                "bucket",
                how="inner",
            ),
            members="count(*)",
            pairs="sum(if(root = largest, 0, double(size)))",
            crowded=f"count_if({_IS_LARGE_BUCKET})",
        )
        if not remaining["members"]:
            return roots
        pair_counts.append(remaining["pairs"])
        if iteration and not _should_continue_pivoting(
            pair_counts, pair_threshold * remaining["members"]
        ):
            break
        root_mapping = _merge_components(
            verify_pairs(_build_pivot_pairs(members, node_columns, prefilter)), scratch
        )
        roots = _update_roots(roots, root_mapping).unionByName(root_mapping)
        members = _update_roots(
            members.filter("node != pivot.node").select("bucket", *node_columns),
            root_mapping,
        )

    edge_dfs = []
    if link_large_buckets and remaining["crowded"]:
        large_bucket_members = (
            members.filter(_IS_LARGE_BUCKET)
            .selectExpr("crowd", *node_columns, "root = largest AS settled")
            .distinct()
        )
        edge_dfs.append(link_large_buckets(large_bucket_members))
        members = members.filter(f"NOT {_IS_LARGE_BUCKET}")
    edge_dfs.append(
        verify_pairs(_build_unresolved_pairs(members, node_columns, prefilter)).select(
            "root", "other_root"
        )
    )
    root_mapping = _merge_components(union_by_name(*edge_dfs), scratch)
    return _update_roots(roots, root_mapping).unionByName(root_mapping)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root node of the edges (``node``, ``other``) to ``root``, the smallest node of its component.

    Each iteration reconnects a node and its smaller neighbours to the smallest neighbour of its smallest neighbour,
    until only stars remain. Paths shrink by a constant factor per iteration, and the number of edges never grows.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node != other")
    current_edges, metrics = scratch.measure(
        oriented_edges.distinct(), moved="count(*)"
    )
    if not metrics["moved"]:
        current_edges = current_edges.limit(0)
    while metrics["moved"]:
        min_neighbours = summarise(current_edges, "node", lowest="min(other)")
        rewired_edges = join_lookup(
            current_edges, min_neighbours, "node", how="inner"
        ).selectExpr(
            "if(other = lowest, node, other) AS follower",
            "lowest AS node",
            "other != lowest AS moved",
        )
        shortcut_edges = join_lookup(rewired_edges, min_neighbours, "node").selectExpr(
            "follower AS node",
            "coalesce(lowest, node) AS other",
            "moved OR lowest IS NOT NULL AS moved",
        )
        distinct_edges = summarise(shortcut_edges, "node", "other", moved="any(moved)")
        current_edges, metrics = scratch.measure(
            distinct_edges, moved="count_if(moved)"
        )
    return current_edges.selectExpr("node", "other AS root")


def join_pair_endpoints(
    pairs: DataFrame, left_nodes: DataFrame, right_nodes: DataFrame
) -> DataFrame:
    """Join ``left_nodes`` on each pair's ``node`` as struct ``a``, and ``right_nodes`` on its ``other`` as ``b``."""
    a, b = (
        df.select("node", F.struct(*df.drop("node").columns))
        for df in (left_nodes, right_nodes)
    )
    return pairs.join(a.toDF("node", "a"), "node").join(b.toDF("other", "b"), "other")


def _should_continue_pivoting(pair_counts: list[float], threshold: int) -> bool:
    """Return whether another pivot iteration is worthwhile, given the unresolved pair count before each one so far.

    Each iteration that failed to halve the count raises the threshold.
    """
    stalled_iterations = sum(
        after > before / 2 for before, after in pairwise(pair_counts)
    )
    return pair_counts[-1] > threshold * 8**stalled_iterations


def _merge_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    return connected_components(
        edges.selectExpr("root AS node", "other_root AS other"), scratch
    )


def _find_unresolved_buckets(
    members: DataFrame, node_columns: list[str], iteration: int
) -> DataFrame:
    """Return the buckets that span several components, with their ``size``, ``largest`` component and a ``pivot``."""
    if iteration == 0:
        # Buckets with the same members choose the same pivot, so their comparisons can be deduplicated.
        pivot_fields = ", ".join(
            f"min_by({name}, node) AS {name}" for name in node_columns
        )
        return summarise(
            members,
            "bucket",
            size="count(*)",
            largest="min(node)",
            pivot=f"struct({pivot_fields})",
        ).filter("size > 1")
    # Later, each bucket samples its own pivot, which gives an unmatched node many chances to find a similar member.
    sample_expr = f"min(struct(xxhash64(bucket, node, {iteration}), struct({', '.join(node_columns)}) AS member))"
    component_stats = summarise(
        members, "bucket", "root", n="count(*)", lowest="min(node)", drawn=sample_expr
    )
    buckets = summarise(
        component_stats,
        "bucket",
        size="sum(n)",
        largest="max(struct(n, root)).root",
        pivot="min(drawn).member",
        # Heavily overlapping buckets tend to share these two values, and can then be searched as one group.
        crowd="struct(min(lowest) AS lowest, max(struct(n, root)).root AS largest)",
        parts="count(*)",
    )
    return buckets.filter("parts > 1").drop("parts")


def _build_pivot_pairs(
    members: DataFrame, node_columns: list[str], prefilter: str
) -> DataFrame:
    pairs = members.select(
        F.struct(*node_columns).alias("a"), F.col("pivot").alias("b")
    )
    return (
        pairs.filter(f"a.root != b.root AND ({prefilter})")
        .selectExpr(*_PAIR_EXPRS)
        .distinct()
    )


def _build_unresolved_pairs(
    members: DataFrame, node_columns: list[str], prefilter: str
) -> DataFrame:
    """Return the cross-component pairs that pass ``prefilter``, each generated only in its first shared bucket."""
    nodes = summarise(
        members,
        *node_columns,
        places="array_sort(collect_list(struct(bucket, size, largest)))",
    )
    status_fields = (
        "slice(places.bucket, 1, before) AS earlier, root = place.largest AS settled"
    )
    memberships = nodes.selectExpr(
        "*", "posexplode(places) AS (before, place)"
    ).selectExpr(
        "place.bucket",
        f"struct({', '.join(node_columns)}, {status_fields}) AS a",
        f"ceil(place.size / {CHUNK_SIZE}) AS portions",
    )
    salted_members = memberships.selectExpr(
        "bucket", "pmod(xxhash64(a.node), portions) AS portion", "a"
    )
    replicated_unsettled = memberships.filter("NOT a.settled").selectExpr(
        "bucket", "explode(sequence(0, portions - 1)) AS portion", "a AS b"
    )
    pair_condition = f"(a.settled OR a.root < b.root) AND ({prefilter}) AND NOT arrays_overlap(a.earlier, b.earlier)"
    return (
        salted_members.join(replicated_unsettled, ["bucket", "portion"])
        .filter(pair_condition)
        .selectExpr(*_PAIR_EXPRS)
    )


def _update_roots(df: DataFrame, root_mapping: DataFrame) -> DataFrame:
    joined = df.join(root_mapping.toDF("root", "new_root"), "root", "left")
    return with_sql(joined, root="coalesce(new_root, root)").select(*df.columns)
