"""Client features, star ratings, and reports on the stored cluster assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.features.clients import CLIENT_FEATURES, client_features
from dunlin.features.predictors import prepare_snapshots
from dunlin.operators.clustering.separation import compute_validity_indices
from dunlin.operators.quantiles import unpivot_numeric
from dunlin.segments.explanations import (
    TOP_DRIVERS,
    compute_centroid_margins,
    compute_cluster_drivers,
    build_cluster_profiles,
    summarise_clusters,
    explain_membership,
    pivot_top_features,
    with_example_flags,
)
from dunlin.segments.rating import (
    compute_client_ratings,
    compute_cluster_ratings,
    compute_risk_points,
)
from dunlin.segments.space import ClientSpace
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table
from dunlin.sources.workspace import pin


def client_feature_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feature table to one row of 49 behavioural features per client."""
    return client_features(
        prepare_snapshots(read_table(spark, data_dir, "features_ml"))
    )


def client_cluster_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client features after log transformation and robust scaling, one row per client and feature."""
    return ClientSpace.fit(client_feature_base(spark, data_dir)).cells()


def client_risk_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every client from one to five stars by its weighted percentile ranks."""
    return compute_client_ratings(rating_reasons(spark, data_dir))


def rating_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each client's risk score into per-feature points, which sum to the score."""
    return compute_risk_points(client_feature_base(spark, data_dir))


def cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored cluster's risk and resulting business name from the current client ratings."""
    return compute_cluster_ratings(
        client_risk_rating(spark, data_dir), _load_cluster_members(spark, data_dir)
    )


def cluster_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the features that distinguish each stored cluster from the whole portfolio.

    Publishes the top drivers, a cluster-by-feature pivot, the cluster summaries and each member's driver values.
    """
    clients, assignments, drivers = _load_cluster_drivers(spark, data_dir)
    Store(spark, output_dir).publish(
        top_drivers=drivers.filter(F.col("rango") <= TOP_DRIVERS),
        strongest_features=pivot_top_features(drivers),
        group_summaries=summarise_clusters(
            build_cluster_profiles(clients, assignments), drivers
        ),
        member_reasons=explain_membership(clients, assignments, drivers),
    )
    return drivers


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's feature means, with z-scores across clusters for comparison."""
    profiles = build_cluster_profiles(
        client_feature_base(spark, data_dir), _load_cluster_members(spark, data_dir)
    )
    over_clause = "OVER (PARTITION BY variable)"
    return unpivot_numeric(profiles, CLIENT_FEATURES, ["cluster"]).selectExpr(
        "cluster",
        "variable AS feature",
        "value AS media",
        f"coalesce(try_divide(value - avg(value) {over_clause}, stddev_pop(value) {over_clause}), 0) AS z_entre_grupos",
    )


def cluster_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored cluster: its size, most frequent sector, and highest and lowest features."""
    clients, assignments, drivers = _load_cluster_drivers(spark, data_dir)
    return summarise_clusters(build_cluster_profiles(clients, assignments), drivers)


def cluster_member_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each client's stored cluster assignment using its values for the cluster's top drivers."""
    return explain_membership(*_load_cluster_drivers(spark, data_dir))


def centroid_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's margin between the two nearest stored centroids, flagging typical and borderline examples."""
    space = ClientSpace.fit(client_feature_base(spark, data_dir))
    return with_example_flags(
        pin(compute_centroid_margins(space, _load_cluster_members(spark, data_dir)))
    )


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size shares and validity indices for the stored clusters."""
    points = ClientSpace.fit(client_feature_base(spark, data_dir)).points
    assigned_points = points.join(_load_cluster_members(spark, data_dir), "cliente_id")
    labelled = pin(
        assigned_points.selectExpr(
            "cliente_id", "vector", "array(bigint(cluster)) AS labels"
        )
    )
    return compute_validity_indices(labelled, "cliente_id", runs=1).selectExpr(
        "n_members AS n_clientes",
        "int(n_clusters) AS n_clusters",
        "try_divide(min_size, n_members) AS min_share",
        "try_divide(max_size, n_members) AS max_share",
        "davies_bouldin",
        "calinski_harabasz",
        "silhouette",
    )


def _load_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segmentos_cliente").select(
        "cliente_id", "cluster"
    )


def _load_cluster_drivers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    clients = client_feature_base(spark, data_dir)
    assignments = _load_cluster_members(spark, data_dir)
    return (
        clients,
        assignments,
        compute_cluster_drivers(clients, ClientSpace.fit(clients), assignments),
    )
