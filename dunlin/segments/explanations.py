"""Cluster explanations: profiles, distinguishing features (drivers), and client-to-centroid distances.

Throughout this module, ``assignments`` is a DataFrame of ``cliente_id`` and ``cluster``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.features.clients import CLIENT_FEATURES
from dunlin.functions.common import concat_in_order
from dunlin.functions.vectors import squared_distance_sql, vector_mean
from dunlin.operators.clustering.metric_tree import MetricTree
from dunlin.operators.clustering.nearest import find_nearest_points
from dunlin.operators.frames import join_lookup, union_by_name, summarise, with_sql
from dunlin.operators.ordered import top_per_group
from dunlin.operators.quantiles import exact_quantiles, unpivot_numeric, value_counts
from dunlin.segments.space import ClientSpace
from dunlin.sources.workspace import pin

TOP_DRIVERS = 8
PIVOT_FEATURES = 18
SUMMARY_DRIVERS = 5
MEMBER_DRIVERS = 6
EXAMPLES_PER_KIND = 3
MAX_REASONS = 4
CENTROIDS_PER_TASK = 1000
NEGLIGIBLE_MEAN = 1e-8

# Display labels for the aggregation suffixes of feature names, as shown to collectors.
_SUFFIX_LABELS = {"_mean": "_prom.", "_max": "_max.", "_sum": "_total"}


def feature_display_label() -> Column:
    """Format the ``feature`` column as a display label for collectors."""
    label = F.col("feature")
    for suffix, replacement in _SUFFIX_LABELS.items():
        label = F.regexp_replace(label, f"{suffix}$", replacement)
    return F.translate(label, "_", " ")


def concat_top_features(ranked: DataFrame, key: str, output_col: str) -> DataFrame:
    """Concatenate the top ``feature`` values for each ``key``, ordered by ``rango``, into ``output_col``."""
    top_features = ranked.filter(F.col("rango") <= MAX_REASONS)
    return top_features.groupBy(key).agg(
        concat_in_order("feature", "rango").alias(output_col)
    )


def build_cluster_profiles(clients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each cluster's size, most frequent sector and feature means."""
    return summarise(
        clients.join(assignments, "cliente_id"),
        "cluster",
        n_clientes="count(*)",
        sector_modal="mode(sector_dominante_modal, true)",
        **{name: f"avg({name})" for name in CLIENT_FEATURES},
    )


def compute_cluster_drivers(
    clients: DataFrame, space: ClientSpace, assignments: DataFrame
) -> DataFrame:
    """Compare each cluster with all clients per feature, ranked by absolute centroid value. The result is pinned."""
    # Global statistics are computed in the same aggregation, as an extra group with a null cluster.
    counts = value_counts(
        union_by_name(clients.join(assignments, "cliente_id"), clients),
        space.features,
        ["cluster"],
    )
    key = ["cluster", "variable"]
    means = summarise(counts, *key, mean="sum(n * value) / sum(n)")
    medians = exact_quantiles(counts, {"median": 50}, key)
    stats = pin(
        summarise(
            union_by_name(means, medians), *key, mean="max(mean)", median="max(median)"
        )
    )
    cluster_stats = stats.selectExpr(
        "cluster",
        "variable AS feature",
        "mean AS cluster_mean",
        "median AS cluster_median",
    )
    global_stats = stats.filter("cluster IS NULL").selectExpr(
        "variable AS feature", "mean AS global_mean", "median AS global_median"
    )
    centroids = summarise(
        space.cells().join(assignments, "cliente_id"),
        "cluster",
        "feature",
        centroide="avg(valor)",
    )
    comparison = cluster_stats.join(global_stats, "feature").join(
        centroids, ["cluster", "feature"]
    )
    return pin(
        comparison.selectExpr(
            "cluster",
            "feature",
            "cluster_mean",
            "cluster_median",
            "global_mean",
            "global_median",
            f"if(abs(global_mean) > {NEGLIGIBLE_MEAN}, cluster_mean / global_mean, NULL) AS ratio",
            "centroide",
            "if(round(centroide, 9) > 0, 'alto', 'bajo') AS direccion",
            "row_number() OVER (PARTITION BY cluster ORDER BY round(abs(centroide), 9) DESC, feature) AS rango",
        )
    )


def pivot_top_features(drivers: DataFrame) -> DataFrame:
    """Pivot centroids to one row per cluster, keeping the features with the largest absolute value in any cluster."""
    ranked_features = summarise(
        drivers, "feature", reach="max(abs(centroide))"
    ).orderBy(F.desc("reach"), "feature")
    top_features = [row.feature for row in ranked_features.head(PIVOT_FEATURES)]
    return (
        drivers.groupBy("cluster")
        .pivot("feature", top_features)
        .agg(F.max("centroide"))
    )


def summarise_clusters(profiles: DataFrame, drivers: DataFrame) -> DataFrame:
    """Summarise each cluster: its size, share of clients, most frequent sector, and highest and lowest features."""
    rank_in_direction = F.row_number().over(
        Window.partitionBy("cluster", "direccion").orderBy("rango")
    )
    driver_labels = (
        drivers.withColumns(
            {"place": rank_in_direction, "feature": feature_display_label()}
        )
        .filter(F.col("place") <= SUMMARY_DRIVERS)
        .groupBy("cluster")
        .agg(
            concat_in_order(
                F.expr("if(direccion = 'alto', feature, NULL)"), "rango"
            ).alias("variables_altas"),
            concat_in_order(
                F.expr("if(direccion = 'bajo', feature, NULL)"), "rango"
            ).alias("variables_bajas"),
        )
    )
    share = F.col("n_clientes") / profiles.agg(F.sum("n_clientes")).scalar()
    return profiles.select(
        "cluster", "n_clientes", share.alias("proporcion"), "sector_modal"
    ).join(driver_labels, "cluster")


def explain_membership(
    clients: DataFrame, assignments: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return each client's values for its cluster's top drivers, with their ratios to the global means."""
    values = unpivot_numeric(
        clients.join(assignments, "cliente_id"),
        CLIENT_FEATURES,
        ["cliente_id", "cluster"],
    )
    top_drivers = drivers.filter(F.col("rango") <= MEMBER_DRIVERS)
    return (
        values.withColumnRenamed("variable", "feature")
        .join(top_drivers, ["cluster", "feature"])
        .selectExpr(
            "cliente_id",
            "cluster",
            "feature",
            "rango",
            "direccion",
            "value AS valor",
            "global_mean",
            f"if(abs(global_mean) > {NEGLIGIBLE_MEAN}, value / global_mean, NULL) AS ratio",
        )
    )


def compute_centroid_distances(space: ClientSpace, assignments: DataFrame) -> DataFrame:
    """Compute each client's ``distancias`` to all centroids, nearest first, and the margin between the nearest two.

    Every task holds all centroids in memory, so use this only when the number of clusters is fixed in advance.
    Otherwise, use ``compute_centroid_margins``.
    """
    assigned_points = space.points.join(assignments, "cliente_id")
    return _with_margins(
        _distances_to_all_centroids(
            assigned_points, _compute_centroids(assigned_points)
        )
    )


def compute_centroid_margins(
    space: ClientSpace,
    assignments: DataFrame,
    centroids_per_task: int = CENTROIDS_PER_TASK,
) -> DataFrame:
    """Compute each client's distances to its assigned centroid and the nearest two, for any number of clusters.

    Up to ``centroids_per_task`` centroids are broadcast. Larger sets use a metric tree search, which is also exact.
    """
    assigned_points = space.points.join(assignments, "cliente_id")
    centroids = pin(_compute_centroids(assigned_points))
    if centroids.count() <= centroids_per_task:
        distances = _distances_to_all_centroids(assigned_points, centroids)
    else:
        distances = _distances_to_nearest_centroids(
            assigned_points, centroids, centroids_per_task
        )
    return _with_margins(distances).drop("distancias")


def with_example_flags(distances: DataFrame) -> DataFrame:
    """Flag each cluster's most typical members and, among the rest, its most borderline. Pin ``distances`` first."""

    def select_examples(df: DataFrame, order_col: str, label: str) -> DataFrame:
        examples = top_per_group(
            df, [F.round(order_col, 9), "cliente_id"], ["cluster"], EXAMPLES_PER_KIND
        )
        return examples.select("cliente_id", F.lit(label).alias("ejemplo"))

    typical = select_examples(distances, "distancia_propia", "representativo")
    borderline = select_examples(
        distances.join(typical, "cliente_id", "left_anti"), "margen", "frontera"
    )
    return distances.join(union_by_name(typical, borderline), "cliente_id", "left")


def _compute_centroids(assigned_points: DataFrame) -> DataFrame:
    return assigned_points.groupBy("cluster").agg(vector_mean("vector").alias("centre"))


def _distances_to_all_centroids(
    assigned_points: DataFrame, centroids: DataFrame
) -> DataFrame:
    centroid_array = summarise(
        centroids, centres="collect_list(struct(cluster, centre))"
    ).scalar()
    distance_expr = f"struct(sqrt({squared_distance_sql('vector', 'other.centre')}) AS distancia, other.cluster AS cluster)"
    points_with_centroids = assigned_points.withColumn("centres", centroid_array)
    distances = with_sql(
        points_with_centroids,
        distancias=f"sort_array(transform(centres, other -> {distance_expr}))",
    )
    return with_sql(
        distances,
        distancia_propia="filter(distancias, other -> other.cluster = cluster)[0].distancia",
    )


def _distances_to_nearest_centroids(
    assigned_points: DataFrame, centroids: DataFrame, centroids_per_task: int
) -> DataFrame:
    tree = MetricTree(
        centroids.selectExpr("'' AS cell", "cluster AS node", "centre AS vector"),
        centroids_per_task,
    )
    nearest = find_nearest_points(
        tree, with_sql(assigned_points, start="cluster"), "cliente_id", 2
    )
    return with_sql(
        join_lookup(assigned_points, centroids, "cluster", how="inner").join(
            nearest, "cliente_id"
        ),
        distancia_propia=f"sqrt({squared_distance_sql('vector', 'centre')})",
        distancias="CAST(nearest AS array<struct<distancia double, cluster int>>)",
    )


def _with_margins(distances: DataFrame) -> DataFrame:
    return distances.selectExpr(
        "cliente_id",
        "cluster",
        "distancias[0].cluster AS cluster_cercano",
        "distancia_propia",
        "distancias[0].distancia AS distancia_1",
        "get(distancias, 1).distancia AS distancia_2",
        "distancia_2 - distancia_1 AS margen",
        "try_divide(margen, distancia_2) AS margen_relativo",
        "distancias",
    )
