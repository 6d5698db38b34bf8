"""Streaming rescoring of all of a client's invoices as change requests arrive."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.features.live import compute_live_features
from dunlin.functions.common import to_utc_date
from dunlin.functions.cutoff import is_active
from dunlin.functions.scores import PROBABILITY_COLUMNS
from dunlin.ledger.closing import CHANGE_REQUEST_TYPES, apply_requests
from dunlin.ledger.scope import affected_invoices, merge_scopes
from dunlin.models.classifier import Classifier
from dunlin.models.registry import get_production_model
from dunlin.operators.frames import (
    join_lookup,
    merged,
    narrowed,
    union_by_name,
    with_sql,
)
from dunlin.sources.ledger import Ledger
from dunlin.sources.requests import BODY_SCHEMAS
from dunlin.sources.store import Release, Store, open_separate_output_store
from dunlin.sources.tables import stream_table
from dunlin.sources.workspace import pin
from dunlin.streaming.batches import process_available_requests, get_late_requests

CURRENT_SCORES = "current_scores"

_STREAM_NAME = "client_rescoring"
_LOG = "rescoring_request_log"
_QUARANTINE = "rescoring_quarantine"
_SCOPE = "affected_invoices"
# Maps each ledger attribute to the table that stores the rows inserted or updated by requests.
_CHANGE_TABLES = {
    "invoices": "changed_invoices",
    "contacts": "added_contacts",
    "promises": "changed_promises",
}
_OUTPUT_COLUMNS = (
    "factura_id",
    "cliente_id",
    "fecha_corte",
    "solicitud_id",
    "alcance",
    "n_eventos",
    "dias_mora_observable",
    "num_facturas_prev",
    "mora_promedio_hist",
    "tasa_cumplimiento",
    "moras_consecutivas",
    "num_gestiones_factura",
    "tasa_contacto_cliente",
    "promesas_total",
    "num_promesas_rotas",
    "tasa_cumpl_promesas",
    "predicted_class",
    "priority_score_0_100",
    "accion_codigo",
)


class _RequestEffects(NamedTuple):
    """Cumulative effects of all requests. ``stale`` is the subset of ``scope`` invalidated by the latest batch."""

    changes: Ledger
    scope: DataFrame
    rejected: DataFrame
    stale: DataFrame


def stream_client_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score new invoices on arrival, and rescore a client's open invoices after a payment, contact or promise.

    Each invoice is scored as of the date of the latest request that affects it, and is removed from the current scores
    once it is no longer active. Only changed ledger rows are stored, and each batch updates them incrementally. A late
    request, whose id is lower than one already applied, triggers a replay of the request log in id order. In both cases
    only invoices whose inputs have changed are scored. To keep the log small, start a new output location for each
    closed month's ledger.
    """
    model = get_production_model(spark, data_dir, model_dir)
    base_ledger = Ledger.read_rated(spark, data_dir)
    store = open_separate_output_store(spark, data_dir, output_dir)

    def rescore_batch(batch: DataFrame, release: Release) -> None:
        requests = batch.filter(
            F.col("tipo").isin(*CHANGE_REQUEST_TYPES)
            | ~F.col("tipo").isin(*BODY_SCHEMAS)
        )
        release.append(_LOG, requests)
        if _LOG in store and get_late_requests(requests, store, _STREAM_NAME).isEmpty():
            effects = _apply_incrementally(base_ledger, requests, store)
        else:
            effects = _recompute_from_scratch(base_ledger, release.read(_LOG), store)
        release.replace(**{_SCOPE: effects.scope, _QUARANTINE: effects.rejected})
        release.replace(
            **{
                table: getattr(effects.changes, attr)
                for attr, table in _CHANGE_TABLES.items()
            }
        )
        scores = _score_invoices(
            effects.stale,
            base_ledger.with_changes(_load_stored_changes(base_ledger, release)),
            model,
        )
        if CURRENT_SCORES in store:
            scores = union_by_name(
                scores,
                store.read(CURRENT_SCORES).join(
                    effects.stale, "factura_id", "left_anti"
                ),
            )
        release.replace(**{CURRENT_SCORES: scores})

    process_available_requests(
        stream_table(spark, data_dir, "solicitudes", files_per_batch),
        store,
        _STREAM_NAME,
        rescore_batch,
    )
    return store.read(CURRENT_SCORES).select(*_OUTPUT_COLUMNS)


def _apply_requests(ledger: Ledger, requests: DataFrame) -> _RequestEffects:
    result = apply_requests(ledger, requests)
    scope = affected_invoices(result, ledger.invoices)
    unknown_type_requests = with_sql(
        requests.filter(~F.col("tipo").isin(*BODY_SCHEMAS)), outcome="'malformed'"
    )
    return _RequestEffects(
        result.changes,
        scope,
        union_by_name(result.rejected, unknown_type_requests),
        stale=scope,
    )


def _apply_incrementally(
    base_ledger: Ledger, requests: DataFrame, store: Store
) -> _RequestEffects:
    stored_changes = _load_stored_changes(base_ledger, store)
    delta = _apply_requests(base_ledger.with_changes(stored_changes), requests)
    stale = merge_scopes(
        delta.scope, store.read(_SCOPE).join(delta.scope, "factura_id", "left_semi")
    )
    scope = merged(store.read(_SCOPE), stale, "factura_id")
    return _RequestEffects(
        stored_changes.with_changes(delta.changes),
        scope,
        union_by_name(store.read(_QUARANTINE), delta.rejected),
        stale,
    )


def _recompute_from_scratch(
    base_ledger: Ledger, requests: DataFrame, store: Store
) -> _RequestEffects:
    """Replay all requests, marking an invoice stale if its requests, its rows or its client's rows have changed."""
    effects = _apply_requests(base_ledger, requests)
    if _SCOPE not in store:
        return effects
    before, after = (
        _fingerprint_changes(changes, scope)
        for changes, scope in (
            (_load_stored_changes(base_ledger, store), store.read(_SCOPE)),
            (effects.changes, effects.scope),
        )
    )
    net_counts = (
        union_by_name(with_sql(before, sign="-1"), with_sql(after, sign="1"))
        .groupBy(before.columns)
        .sum("sign")
    )
    changed_keys = pin(
        net_counts.filter("`sum(sign)` != 0").select("factura_id", "cliente_id")
    )
    invoices = narrowed(
        base_ledger.with_changes(effects.changes).invoices,
        changed_keys.select("cliente_id"),
    )
    client_invoices = join_lookup(
        invoices,
        changed_keys.select("cliente_id").distinct(),
        "cliente_id",
        how="left_semi",
    )
    stale_ids = (
        union_by_name(changed_keys, client_invoices).select("factura_id").distinct()
    )
    return effects._replace(
        stale=pin(stale_ids.join(effects.scope, "factura_id", "left"))
    )


def _fingerprint_changes(changes: Ledger, scope: DataFrame) -> DataFrame:
    """Hash the content of each row.

    Contact and promise id values are left out: a late request renumbers the later ones without changing any feature.
    """
    contacts = with_sql(changes.contacts, gestion_id="length(gestion_id)")
    tables = (
        changes.invoices,
        contacts,
        changes.promises.drop("promesa_id", "gestion_id"),
    )
    return union_by_name(
        *(
            table.selectExpr(
                "factura_id", "cliente_id", "md5(to_json(struct(*))) AS content"
            )
            for table in tables
        ),
        scope.selectExpr("factura_id", "md5(to_json(struct(*))) AS content"),
    )


def _load_stored_changes(base_ledger: Ledger, source: Store | Release) -> Ledger:
    return replace(
        base_ledger,
        **{attr: source.read(table) for attr, table in _CHANGE_TABLES.items()},
    )


def _score_invoices(scope: DataFrame, ledger: Ledger, model: Classifier) -> DataFrame:
    cutoffs = scope.select(
        "factura_id",
        "n_eventos",
        "newest.solicitud_id",
        to_utc_date("enviada_at").alias("fecha_corte"),
        F.expr("if(newest.factura_id = factura_id, 'factura', 'cliente') AS alcance"),
    )
    invoices = narrowed(ledger.invoices, scope.select("factura_id"))
    active_invoices = pin(
        invoices.join(cutoffs, "factura_id").filter(is_active(F.col("fecha_corte")))
    )
    ledger_subset = ledger.around(active_invoices)
    # Materialize only the invoices: features read them several times, but the much larger contacts and promises only twice.
    features = compute_live_features(
        active_invoices,
        replace(ledger_subset, invoices=pin(ledger_subset.invoices)),
        few=True,
    )
    scores = model.recommend(features).select(*_OUTPUT_COLUMNS, *PROBABILITY_COLUMNS)
    return scores.withColumns(
        {"modelo_version": F.lit(model.version), "scored_at": F.now()}
    )
