"""Star ratings from each client's percentile ranks on 13 behavioural features, independent of any clustering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.common import first_match
from dunlin.operators.frames import create_small_table, summarise, with_sql
from dunlin.operators.ordered import with_row_number
from dunlin.operators.quantiles import unpivot_numeric, with_percentile_rank
from dunlin.sources.workspace import pin

# Weights of the features that increase a client's risk, followed by those that decrease it.
RISK_WEIGHTS = {
    "mora_promedio_hist_mean": 1.4,
    "mora_ultimo_tramo_mean": 1.4,
    "dias_mora_observable_mean": 1.3,
    "moras_consecutivas_mean": 1.3,
    "ratio_promesas_rotas_mean": 1.2,
    "friccion_contacto_mean": 1.1,
    "num_no_contesta_cons_mean": 0.9,
    "tiene_disputa_activa_mean": 0.8,
    "esta_vencida_al_corte_mean": 0.8,
}
PROTECTIVE_WEIGHTS = {
    "tasa_cumplimiento_mean": 1.4,
    "tasa_contacto_cliente_mean": 1.0,
    "tasa_cumpl_promesas_mean": 1.2,
    "dias_hasta_vence_pos_mean": 0.6,
}

# Labels shown to collectors when a feature contributes to a client's risk.
BEHAVIOUR_LABELS = {
    "mora_promedio_hist_mean": "mora historica",
    "mora_ultimo_tramo_mean": "mora reciente",
    "dias_mora_observable_mean": "dias de mora observables",
    "moras_consecutivas_mean": "moras consecutivas",
    "ratio_promesas_rotas_mean": "promesas rotas",
    "friccion_contacto_mean": "friccion de contacto",
    "num_no_contesta_cons_mean": "no contestacion",
    "tiene_disputa_activa_mean": "disputas activas",
    "esta_vencida_al_corte_mean": "facturas vencidas al corte",
    "tasa_cumplimiento_mean": "bajo cumplimiento historico",
    "tasa_contacto_cliente_mean": "baja contactabilidad",
    "tasa_cumpl_promesas_mean": "bajo cumplimiento de promesas",
    "dias_hasta_vence_pos_mean": "poco margen preventivo antes de vencer",
}

# Client risk band labels, from highest to lowest risk.
RISK_LEVELS = ("Critico", "Alto", "Medio", "Bajo")

# Maximum risk score (inclusive) for each star rating; higher scores get one star.
STAR_THRESHOLDS = {5: 20, 4: 40, 3: 60, 2: 80}

# Rules that assign a business name to each cluster; the first match applies.
CLUSTER_NAME_RULES = {
    "Clientes atipicos de bajo volumen": "n_clientes <= 5",
    "Clientes de alto riesgo operativo": "rango_riesgo = 1",
    "Clientes preventivos o de menor riesgo": "rango_riesgo = rango_riesgo_total",
    "Clientes recurrentes de comportamiento general": "true",
}


def stars(risk_col: str) -> Column:
    """Map a 0-100 risk score, rounded to two decimals, to a star rating."""
    return first_match(
        (
            (F.round(risk_col, 2) <= threshold, n_stars)
            for n_stars, threshold in STAR_THRESHOLDS.items()
        ),
        1,
    )


def compute_risk_points(clients: DataFrame) -> DataFrame:
    """Compute the points that each feature contributes to each client's risk score, ranked per client."""
    weights = RISK_WEIGHTS | PROTECTIVE_WEIGHTS
    values = with_sql(
        unpivot_numeric(clients, list(weights), ["cliente_id"]), level="round(value, 9)"
    )
    weight_lookup = create_small_table(
        clients.sparkSession,
        (
            (name, position, weight, name in PROTECTIVE_WEIGHTS)
            for position, (name, weight) in enumerate(weights.items())
        ),
        "variable string, place int, weight double, protects boolean",
    )
    ranked = with_percentile_rank(values, ["variable"], "level", "percentile").join(
        F.broadcast(weight_lookup), "variable"
    )
    risk_points = ranked.selectExpr(
        "cliente_id",
        "variable AS feature",
        "value AS valor",
        "place",
        "if(protects, 1 - percentile, percentile) AS componente",
        f"100 * componente * weight / {sum(weights.values())}D AS puntos",
    )
    rank_window = Window.partitionBy("cliente_id").orderBy(
        F.round("puntos", 9).desc(), "place"
    )
    return risk_points.withColumn("rango", F.row_number().over(rank_window)).drop(
        "place"
    )


def compute_client_ratings(risk_points: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_risk_points`` into a 0-100 risk score and a star rating per client."""
    risk_scores = summarise(risk_points, "cliente_id", riesgo_0_100="sum(puntos)")
    ratings = risk_scores.withColumn("rating_estrellas", stars("riesgo_0_100"))
    return with_sql(
        ratings,
        rating_label="rating_estrellas || if(rating_estrellas = 1, ' estrella', ' estrellas')",
    )


def compute_cluster_ratings(ratings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each cluster's risk statistics, star rating, risk rank (1 is the riskiest) and business name."""
    cluster_stats = summarise(
        ratings.join(assignments, "cliente_id"),
        "cluster",
        n_clientes="count(*)",
        riesgo_medio="avg(riesgo_0_100)",
        riesgo_min="min(riesgo_0_100)",
        riesgo_max="max(riesgo_0_100)",
        rating_promedio="avg(rating_estrellas)",
        **{
            f"estrellas_{n_stars}": f"count_if(rating_estrellas = {n_stars})"
            for n_stars in range(1, 6)
        },
    )
    rated = pin(cluster_stats.withColumn("rating_cluster", stars("riesgo_medio")))
    ranked = with_row_number(
        rated, [-F.col("riesgo_medio"), "cluster"], name="rango_riesgo"
    )
    cluster_name = first_match(
        (F.expr(condition), name) for name, condition in CLUSTER_NAME_RULES.items()
    )
    named_clusters = ranked.withColumn("tipo_cliente", cluster_name).drop(
        "rango_riesgo_total"
    )
    return with_sql(named_clusters, rango_riesgo="int(rango_riesgo)")
