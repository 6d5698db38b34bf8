"""Collector work queues, ranked by the stored scores for the cutoff date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import CUTOFF_DATE, PREVIOUS_CUTOFF_DATE
from dunlin.errors import InputError
from dunlin.features.live import get_invoices_at_cutoff, compute_live_features
from dunlin.functions.actions import IS_HIGH_AMOUNT
from dunlin.functions.common import contains_ignore_case
from dunlin.functions.cutoff import (
    is_active,
    is_issued,
    is_withdrawn,
    observable_days_late,
    mask_until_paid,
    is_promise_expired,
    queue_state,
)
from dunlin.functions.scores import priority_sort_key, priority_band
from dunlin.models.history import with_stored_scores
from dunlin.operators.frames import union_by_name, summarise, with_sql
from dunlin.operators.ordered import top_per_group, paginate, with_row_number
from dunlin.plans.operations.recommendations import collector_worklist
from dunlin.sources.ledger import Ledger
from dunlin.sources.tables import read_table, read_tables
from dunlin.sources.workspace import pin

QUEUE_TABLES = ("facturas", "clientes", "predicciones_factura")
QUEUE_STATES = ("preventive", "overdue", "paid")
SEARCH_BANDS = ("critico", "alto", "medio", "bajo")

_BOOLEAN_FILTERS = {
    "promesa_activa": "tiene_promesa_activa = 1",
    "disputa_activa": "tiene_disputa_activa = 1",
    "sin_gestion_previa": "sin_gestion_previa = 1",
    "promesa_vencida": "promise_expired",
    "vencida": "dias_hasta_vence < 0",
    "vence_en_7": "dias_hasta_vence BETWEEN 0 AND 7",
    "monto_alto": IS_HIGH_AMOUNT,
}

# Maps each work queue filter to the SQL expression that computes its value for an invoice.
QUEUE_FILTERS = {
    "sector": "sector",
    "rating": "coalesce(string(rating_estrellas), 'sin_rating')",
    **{
        name: f"if({condition}, 'si', 'no')"
        for name, condition in _BOOLEAN_FILTERS.items()
    },
}


def build_open_queue(
    invoices: DataFrame, clients: DataFrame, predictions: DataFrame, cut: date
) -> DataFrame:
    """Return the active invoices of known clients, with client columns, ``estado_corte`` and any stored scores."""
    active_invoices = invoices.filter(is_active(cut)).join(clients, "cliente_id")
    return with_stored_scores(active_invoices, predictions, cut).withColumn(
        "estado_corte", queue_state(cut)
    )


def with_expired_promise(
    invoices: DataFrame, promises: DataFrame, cut: date
) -> DataFrame:
    """Add ``promise_expired``: true if a promise on the invoice had expired unresolved by the cutoff, otherwise null."""
    expired = promises.filter(is_promise_expired(cut)).selectExpr(
        "factura_id", "true AS promise_expired"
    )
    return invoices.join(expired.distinct(), "factura_id", "left")


def prioritized_queue(
    spark: SparkSession,
    data_dir: str,
    cut: date = CUTOFF_DATE,
    state: str | None = None,
    length: int = 200,
) -> DataFrame:
    """Return the top invoices by priority score in the preventive, overdue and paid queues, or only in ``state``."""
    if state not in (None, *QUEUE_STATES):
        raise InputError(
            f"Unknown queue {state}; choose among {', '.join(QUEUE_STATES)}"
        )
    invoices, clients, predictions, segments = read_tables(
        spark, data_dir, *QUEUE_TABLES, "segmentos_cliente"
    )
    eligible = invoices.filter(is_issued(cut) & ~is_withdrawn()).withColumn(
        "estado_corte", queue_state(cut)
    )
    if state is not None:
        eligible = eligible.filter(F.col("estado_corte") == state)
    scored = with_stored_scores(eligible, predictions, cut).join(clients, "cliente_id")
    top_invoices = top_per_group(
        scored, [priority_sort_key(), "factura_id"], ["estado_corte"], length
    )
    return top_invoices.join(segments, "cliente_id", "left").select(
        "estado_corte",
        "posicion",
        "factura_id",
        "cliente_id",
        "nombre",
        "sector",
        "monto",
        "fecha_vencimiento",
        mask_until_paid("fecha_pago_real", cut).alias("fecha_pago_real"),
        observable_days_late(cut).alias("dias_mora_observable"),
        "predicted_class",
        "any_late_probability",
        "high_risk_probability",
        "priority_score_0_100",
        "rating_estrellas",
    )


def queue_search(
    spark: SparkSession,
    data_dir: str,
    cut: date = CUTOFF_DATE,
    text: str = "logística",
    page: int | None = None,
    page_size: int = 15,
    all_fields: bool = False,
) -> DataFrame:
    """Search the open queue by invoice id, client id, name or sector, paginating within each queue and score band.

    ``all_fields`` also searches the label of the predicted class and the name of the recommended action.
    """
    queue = build_open_queue(*read_tables(spark, data_dir, *QUEUE_TABLES), cut)
    search_cols = ["factura_id", "cliente_id", "nombre", "sector"]
    if all_fields:
        recommendations = collector_worklist(spark, data_dir, cut).select(
            "factura_id", "etiqueta", "accion_nombre"
        )
        queue = queue.join(recommendations, "factura_id", "left")
        search_cols = [*search_cols, "etiqueta", "accion_nombre"]
    matches = queue.filter(
        contains_ignore_case(F.concat_ws(" ", *search_cols), text)
    ).select(
        "factura_id",
        "estado_corte",
        priority_band(SEARCH_BANDS).alias("banda"),
        "priority_score_0_100",
    )
    ranked = with_row_number(
        pin(matches), [priority_sort_key(), "factura_id"], ["estado_corte", "banda"]
    )
    return paginate(ranked, page_size, page).drop("posicion_total")


def queue_changes(
    spark: SparkSession,
    data_dir: str,
    before: date = PREVIOUS_CUTOFF_DATE,
    after: date = CUTOFF_DATE,
) -> DataFrame:
    """Compare the full queue between two scoring dates, reporting entries, exits and changes in score and rank."""
    tables = read_tables(spark, data_dir, *QUEUE_TABLES)
    snapshots = union_by_name(
        *(
            build_open_queue(*tables, cut).selectExpr(
                f"'{side}' AS side",
                "factura_id",
                "estado_corte = 'overdue' AS overdue",
                "priority_score_0_100",
            )
            for side, cut in (("antes", before), ("despues", after))
        )
    )
    ranked = with_row_number(
        pin(snapshots), ["overdue", priority_sort_key(), "factura_id"], ["side"]
    )
    comparison = summarise(
        ranked,
        "factura_id",
        cambio="CASE WHEN count(*) = 2 THEN 'sigue' WHEN bool_or(side = 'antes') THEN 'sale' ELSE 'entra' END",
        **{
            f"{name}_{side}": f"max({column}) FILTER (WHERE side = '{side}')"
            for name, column in (
                ("score", "priority_score_0_100"),
                ("posicion", "posicion"),
            )
            for side in ("antes", "despues")
        },
    )
    return comparison.selectExpr(
        "factura_id",
        "cambio",
        "score_antes",
        "score_despues",
        "round(score_despues - score_antes, 2) AS score_delta",
        "posicion_antes",
        "posicion_despues",
        "posicion_antes - posicion_despues AS posicion_delta",
    )


def queue_filter_counts(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Return the active invoice count and total amount for each value of each filter in ``QUEUE_FILTERS``."""
    queue = with_sql(_load_invoice_features(spark, data_dir, cut), **QUEUE_FILTERS)
    filter_values = queue.unpivot("monto", list(QUEUE_FILTERS), "filtro", "valor")
    return summarise(
        filter_values, "filtro", "valor", n_facturas="count(*)", monto="sum(monto)"
    )


def filtered_queue(
    spark: SparkSession,
    data_dir: str,
    cut: date = CUTOFF_DATE,
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the active invoices that match all ``filters``, with one column per queue filter.

    Supports the filters listed by ``queue_filter_counts``, plus ``estado`` (the invoice state) and ``riesgo`` (the
    priority level of its stored score).
    """
    filter_names = [*QUEUE_FILTERS, "estado", "riesgo"]
    if unknown_filters := set(filters or ()) - set(filter_names):
        raise InputError(
            f"Unknown filters {', '.join(sorted(unknown_filters))}; choose among {', '.join(filter_names)}"
        )
    enriched = with_sql(
        _load_invoice_features(spark, data_dir, cut),
        **QUEUE_FILTERS,
        estado="estado_factura",
    )
    scored = with_stored_scores(
        enriched, read_table(spark, data_dir, "predicciones_factura"), cut
    )
    queue = scored.withColumn("riesgo", priority_band()).select(
        "factura_id", "cliente_id", "monto", *filter_names
    )
    for name, value in (filters or {}).items():
        queue = queue.filter(F.col(name) == value)
    return queue


def _load_invoice_features(spark: SparkSession, data_dir: str, cut: date) -> DataFrame:
    ledger = Ledger.read_rated(spark, data_dir)
    features = compute_live_features(
        get_invoices_at_cutoff(ledger.invoices.filter(is_active(cut)), cut), ledger, cut
    )
    return with_expired_promise(features, ledger.promises, cut)
