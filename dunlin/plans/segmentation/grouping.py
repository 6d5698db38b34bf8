"""Client clustering jobs: k-means segmentation for operations, DBSCAN, and a 2D PCA projection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import SEED
from dunlin.operators.clustering.dbscan import NOISE, DbscanParams, dbscan
from dunlin.operators.clustering.kmeans import (
    KMeansParams,
    fit_kmeans,
    with_cluster_labels,
)
from dunlin.operators.clustering.separation import compute_validity_indices
from dunlin.operators.frames import join_lookup, summarise, run_concurrently
from dunlin.operators.principal_axes import compute_principal_axes, project
from dunlin.plans.segmentation.ratings import client_feature_base
from dunlin.segments.explanations import (
    compute_centroid_distances,
    compute_cluster_drivers,
    build_cluster_profiles,
    concat_top_features,
)
from dunlin.segments.rating import (
    compute_client_ratings,
    compute_cluster_ratings,
    compute_risk_points,
)
from dunlin.segments.space import ClientSpace
from dunlin.sources.store import Store
from dunlin.sources.workspace import pin

DEFAULT_CLUSTERS = 3
KMEANS_N_INIT = 20


def client_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: int = DEFAULT_CLUSTERS,
) -> DataFrame:
    """Cluster clients by behaviour, rate them, and publish the operational segment table with explanations."""
    return publish_segments(
        client_feature_base(spark, data_dir), Store(spark, output_dir), groups
    )


def publish_segments(
    clients: DataFrame, store: Store, groups: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Publish ``segmentos_cliente`` and the cluster profiles, drivers, ratings, quality metrics and centroid distances."""
    space, risk_points = run_concurrently(
        store.spark,
        lambda: ClientSpace.fit(clients),
        lambda: pin(compute_risk_points(clients)),
    )
    solutions = fit_kmeans(
        space.points,
        "cliente_id",
        [KMeansParams(groups, "k-means++", KMEANS_N_INIT)],
        SEED,
    )
    labelled = pin(with_cluster_labels(space.points, solutions))
    assignments = labelled.selectExpr("cliente_id", "int(labels[0]) AS cluster")
    ratings = compute_client_ratings(risk_points)
    drivers, cluster_ratings, quality = run_concurrently(
        store.spark,
        lambda: compute_cluster_drivers(clients, space, assignments),
        lambda: compute_cluster_ratings(ratings, assignments),
        lambda: compute_validity_indices(labelled, "cliente_id", runs=1),
    )
    cluster_lookup = cluster_ratings.join(
        concat_top_features(drivers, "cluster", "por_que_cluster"), "cluster"
    )
    segments = (
        assignments.join(ratings, "cliente_id")
        .join(
            concat_top_features(risk_points, "cliente_id", "por_que_rating"),
            "cliente_id",
        )
        .join(clients, "cliente_id")
        .join(F.broadcast(cluster_lookup), "cluster")
        .select(
            "cliente_id",
            "cluster",
            "tipo_cliente",
            "riesgo_0_100",
            "rating_estrellas",
            "rating_label",
            "por_que_rating",
            "por_que_cluster",
            "sector_dominante_modal",
            "n_facturas_total",
            "n_cortes_total",
        )
    )
    store.publish(
        segmentos_cliente=segments,
        group_profiles=build_cluster_profiles(clients, assignments),
        group_drivers=drivers,
        group_ratings=cluster_ratings,
        group_quality=quality.drop("run"),
        centre_distances=compute_centroid_distances(space, assignments),
    )
    return store.read("segmentos_cliente")


def client_dbscan(spark: SparkSession, data_dir: str, eps: float = 0.5) -> DataFrame:
    """Label clients as core, border or noise with DBSCAN. Each cluster is identified by its smallest core client ID."""
    points = ClientSpace.fit(client_feature_base(spark, data_dir)).points
    labelled = dbscan(
        points, "cliente_id", [DbscanParams(eps, default_min_samples(points.count()))]
    )
    cluster_ids = summarise(
        labelled.filter("node = labels[0]"), "node", cluster="min(cliente_id)"
    )
    point_types = labelled.selectExpr(
        "cliente_id",
        f"CASE WHEN core[0] THEN 'core' WHEN labels[0] = {NOISE} THEN 'noise' ELSE 'border' END AS tipo",
        f"nullif(labels[0], {NOISE}) AS node",
    )
    return join_lookup(point_types, cluster_ids, "node").drop("node")


def default_min_samples(n_clients: int) -> int:
    """Return the default DBSCAN ``min_samples``: 5, or as low as 2 for portfolios of fewer than 100 clients."""
    return min(5, max(2, n_clients // 20))


def client_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each client onto the first two principal components, for plotting the portfolio."""
    points = ClientSpace.fit(client_feature_base(spark, data_dir)).points
    axes = compute_principal_axes(points)
    projected = project(points, axes, 2).withColumn(
        "shares", F.lit(axes.shares[:2].tolist())
    )
    return projected.selectExpr(
        "cliente_id",
        "vector[0] AS pc1",
        "coalesce(get(vector, 1), 0) AS pc2",
        "shares[0] AS ratio_pc1",
        "coalesce(get(shares, 1), 0) AS ratio_pc2",
    )
