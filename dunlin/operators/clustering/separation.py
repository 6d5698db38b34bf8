"""Cluster validity indices: silhouette, Davies-Bouldin and Calinski-Harabasz.

The input is a pinned table with a key, ``vector`` and ``labels``, which holds one cluster label per *run* (negative for
noise). All runs are evaluated in the same passes. A run may have any number of clusters: the centres are indexed in a
metric tree, so each cluster or member is only compared with the clusters that can affect its score.
"""

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.vectors import squared_distance_sql, vector_mean
from dunlin.operators.arrays import register_pickle_by_value
from dunlin.operators.clustering.metric_tree import (
    BLOCK_POINTS,
    MetricTree,
    NeighbourPairs,
    SearchSpec,
)
from dunlin.operators.clustering.silhouette import Precision, mean_silhouettes
from dunlin.operators.frames import (
    join_lookup,
    broadcast_if_small,
    create_small_table,
    union_by_name,
    summarise,
    run_concurrently,
    with_sql,
)
from dunlin.sources.workspace import pin

VALIDITY_INDICES = ("silhouette", "davies_bouldin", "calinski_harabasz")

_MAX_BROADCAST_CENTRES = 20_000
_RUN_STATS_SCHEMA = "run int, n_members bigint, n_clusters bigint, min_size bigint, max_size bigint, overall array<double>"


def compute_validity_indices(
    labelled_points: DataFrame,
    key: str,
    runs: int,
    precision: Precision = Precision(),
    block_points: int = BLOCK_POINTS,
    meter: Accumulator | None = None,
) -> DataFrame:
    """Return per ``run`` the member and cluster counts, min and max cluster size, indices and ``silhouette_error``.

    Noise is excluded. The indices are null unless there are at least two clusters and more members than clusters. The
    silhouette is guaranteed to be within ``precision`` of the exact value; the other two are exact. ``meter`` counts
    the distance computations against centres.
    """
    spark = labelled_points.sparkSession
    members = labelled_points.selectExpr(
        f"{key} AS node", "vector", "posexplode(labels) AS (run, label)"
    ).filter("label >= 0")
    members = with_sql(members, cluster="concat(run, ':', label)").drop("label")
    centres = pin(
        members.groupBy("run", "cluster").agg(
            F.count("*").alias("n"), vector_mean("vector").alias("centre")
        )
    )
    run_aggregates = centres.groupBy("run").agg(
        F.sum("n").alias("n_members"),
        F.count("*").alias("n_clusters"),
        F.min("n").alias("min_size"),
        F.max("n").alias("max_size"),
        vector_mean("centre", weight="n").alias("overall"),
    )
    stats_by_run = {row.run: row for row in run_aggregates.collect()}
    run_stats = create_small_table(
        spark,
        (stats_by_run.get(run, (run, 0, 0, 0, 0, None)) for run in range(runs)),
        _RUN_STATS_SCHEMA,
    )
    valid_runs = [
        row for row in stats_by_run.values() if 1 < row.n_clusters < row.n_members
    ]
    if not valid_runs:
        return with_sql(
            run_stats,
            **dict.fromkeys((*VALIDITY_INDICES, "silhouette_error"), "double(NULL)"),
        ).drop("overall")

    centres = centres.filter(F.col("run").isin([row.run for row in valid_runs]))
    valid_members = join_lookup(
        members,
        broadcast_if_small(centres.drop("run"), _MAX_BROADCAST_CENTRES),
        "cluster",
        how="inner",
    )
    valid_members = pin(
        with_sql(valid_members, offset=squared_distance_sql("vector", "centre")).drop(
            "centre"
        )
    )
    dispersion = summarise(
        valid_members, "cluster", within="sum(offset)", radius="avg(sqrt(offset))"
    )
    clusters = pin(
        centres.join(dispersion, "cluster").withColumnsRenamed(
            {"cluster": "node", "centre": "vector"}
        )
    )
    tree = MetricTree(with_sql(clusters, cell="string(run)"), block_points, meter)
    between_dispersion_sql = f"sum(n * {squared_distance_sql('vector', 'overall')})"
    calinski_harabasz = summarise(
        clusters.join(F.broadcast(run_stats), "run"),
        "run",
        calinski_harabasz=f"try_divide({between_dispersion_sql} * (sum(n) - count(*)), sum(within) * (count(*) - 1))",
    )
    davies_bouldin, silhouettes = run_concurrently(
        spark,
        lambda: pin(
            summarise(max_overlap_ratios(tree), "run", davies_bouldin="avg(overlap)")
        ),
        lambda: mean_silhouettes(valid_members, tree, valid_runs, precision),
    )
    return run_stats.drop("overall").join(
        silhouettes.join(davies_bouldin, "run").join(calinski_harabasz, "run"),
        "run",
        "left",
    )


def max_overlap_ratios(tree: MetricTree) -> DataFrame:
    """Return each cluster's maximum ratio of summed radii to centre distance. Clusters need ``run`` and ``radius``.

    Uses branch and bound: the maximum ratio in a cluster's own block and the largest radius in a cell limit how far
    away a cluster in that cell can be and still give a higher ratio. Pairs with identical centres are ignored.
    """
    search_spec = SearchSpec(
        _get_overlap_radius,
        _compute_overlap_ratios,
        "run int, node string, overlap double",
        ["radius"],
        sharp=[0.0],
    )
    local_ratios = tree.search_home(
        search_spec, with_sql(tree.points, overlap="0D"), tree.points
    )
    if not tree.is_divided:
        return local_ratios
    queries = pin(tree.points.join(local_ratios.drop("run"), "node"))
    all_ratios = union_by_name(
        queries.select(local_ratios.columns),
        tree.search_abroad(search_spec, queries, tree.points),
    )
    return summarise(all_ratios, "run", "node", overlap="max(overlap)")


def _get_overlap_radius(clusters: pa.Table, peaks: np.ndarray) -> np.ndarray:
    max_ratios = clusters["overlap"].to_numpy()[:, None]
    radius_sums = clusters["radius"].to_numpy()[:, None] + peaks[:, 0]
    return np.divide(
        radius_sums,
        max_ratios,
        out=np.where(radius_sums > 0, np.inf, 0),
        where=max_ratios > 0,
    )


def _compute_overlap_ratios(
    clusters: pa.Table, others: pa.Table, pairs: NeighbourPairs
) -> pa.Table:
    cluster_idx, other_idx, distances = (
        column[pairs.distances > 0] for column in pairs
    )
    max_ratios = np.zeros(len(clusters))
    np.maximum.at(
        max_ratios,
        cluster_idx,
        (
            clusters["radius"].to_numpy()[cluster_idx]
            + others["radius"].to_numpy()[other_idx]
        )
        / distances,
    )
    return pa.table(
        {"run": clusters["run"], "node": clusters["node"], "overlap": max_ratios}
    )


register_pickle_by_value(__name__)
