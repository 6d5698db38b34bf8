"""Client detail cards: a one-row summary of each client for collectors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import CUTOFF_DATE
from dunlin.features.live import compute_client_behaviour
from dunlin.functions.common import translate
from dunlin.functions.cutoff import is_active, is_issued
from dunlin.functions.scores import priority_band
from dunlin.operators.frames import run_concurrently, with_sql
from dunlin.plans.segmentation.ratings import client_feature_base
from dunlin.segments.explanations import (
    compute_cluster_drivers,
    build_cluster_profiles,
    summarise_clusters,
    concat_top_features,
    feature_display_label,
)
from dunlin.segments.rating import (
    BEHAVIOUR_LABELS,
    RISK_LEVELS,
    compute_client_ratings,
    compute_cluster_ratings,
    compute_risk_points,
)
from dunlin.segments.space import ClientSpace
from dunlin.sources.ledger import Ledger
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table
from dunlin.sources.workspace import pin

_BEHAVIOUR_COLUMNS = (
    "tasa_cumplimiento",
    "mora_promedio_hist",
    "moras_consecutivas",
    "num_promesas_rotas",
    "tasa_contacto_cliente",
)
_SEGMENT_COLUMNS = (
    "riesgo_0_100",
    "rating_estrellas",
    "nivel_riesgo",
    "por_que_rating",
    "tipo_cliente",
    "rasgos_cluster",
)


def client_detail_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: date = CUTOFF_DATE,
    client_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each client's invoice counts and behaviour at the cutoff, with its rating, risk level, segment and reasons.

    Publishes the cards, including the client attributes, and a summary of each stored cluster. ``client_ids`` filters
    the cards only; ratings and clusters are always relative to all clients.
    """
    ledger = Ledger.read(spark, data_dir)
    segments, cluster_summaries = _load_client_segments(spark, data_dir)
    invoice_counts = (
        ledger.invoices.filter(is_issued(cutoff_date))
        .groupBy("cliente_id")
        .agg(
            F.count("*").alias("n_facturas"),
            F.count_if(is_active(cutoff_date)).alias("n_activas"),
        )
    )
    selected_clients = (
        ledger.clients
        if client_ids is None
        else ledger.clients.filter(F.col("cliente_id").isin(list(client_ids)))
    )
    cards = (
        selected_clients.join(invoice_counts, "cliente_id", "left")
        .fillna(0, ["n_facturas", "n_activas"])
        .join(
            compute_client_behaviour(ledger, cutoff_date).select(
                "cliente_id", *_BEHAVIOUR_COLUMNS
            ),
            "cliente_id",
        )
        .join(segments, "cliente_id", "left")
    )
    store = Store(spark, output_dir).publish(
        client_cards=cards, group_summaries=cluster_summaries
    )
    return store.read("client_cards").select(
        "cliente_id", "n_facturas", "n_activas", *_BEHAVIOUR_COLUMNS, *_SEGMENT_COLUMNS
    )


def _load_client_segments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rating and segment of each client in the feature table, and the cluster summaries."""
    clients = client_feature_base(spark, data_dir)
    assignments = read_table(spark, data_dir, "segmentos_cliente").select(
        "cliente_id", "cluster"
    )
    risk_points, drivers = run_concurrently(
        spark,
        lambda: pin(compute_risk_points(clients)),
        lambda: compute_cluster_drivers(clients, ClientSpace.fit(clients), assignments),
    )
    ratings = with_sql(
        compute_client_ratings(risk_points), shown_risk="round(riesgo_0_100, 2)"
    )
    reasons = risk_points.withColumn(
        "feature", translate(F.col("feature"), BEHAVIOUR_LABELS)
    )
    top_drivers = concat_top_features(
        drivers.withColumn("feature", feature_display_label()),
        "cluster",
        "rasgos_cluster",
    )
    clusters = (
        compute_cluster_ratings(ratings, assignments)
        .select("cluster", "tipo_cliente")
        .join(top_drivers, "cluster", "left")
    )
    segments = (
        ratings.withColumn("nivel_riesgo", priority_band(RISK_LEVELS, "shown_risk"))
        .join(
            concat_top_features(reasons, "cliente_id", "por_que_rating"), "cliente_id"
        )
        .join(assignments.join(clusters, "cluster"), "cliente_id", "left")
    )
    return segments.select("cliente_id", *_SEGMENT_COLUMNS), summarise_clusters(
        build_cluster_profiles(clients, assignments), drivers
    )
