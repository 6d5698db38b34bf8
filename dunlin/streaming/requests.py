"""Streaming jobs that ingest change requests, apply them to the ledger, and rescore the affected invoices."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.features.live import compute_live_features
from dunlin.functions.common import to_utc_date
from dunlin.functions.scores import PROBABILITY_COLUMNS
from dunlin.ledger.records import (
    CONTACT_ID_PREFIX,
    PROMISE_ID_PREFIX,
    validate_contact_requests,
    validate_promises_against_tables,
)
from dunlin.ledger.replay import build_invoice_events, replay_events
from dunlin.ledger.rules import INVOICE_CHANGE_RULES, IS_ACCEPTED
from dunlin.models.history import BY_EVENT, PredictionHistory, to_history_records
from dunlin.models.registry import get_production_model
from dunlin.operators.frames import merged, narrowed, union_by_name, summarise, with_sql
from dunlin.sources.ledger import Ledger
from dunlin.sources.requests import ENVELOPE_COLUMNS, parse_requests
from dunlin.sources.store import Release, Store, open_separate_output_store
from dunlin.sources.tables import conform_to_schema, read_tables, stream_table
from dunlin.sources.workspace import pin
from dunlin.streaming.batches import process_available_requests, lookup_stored_rows


def stream_request_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each request exactly once, partitioning well-formed requests by day and quarantining the rest."""

    def ingest_batch(batch: DataFrame, release: Release) -> None:
        parsed = parse_requests(batch).select(
            *ENVELOPE_COLUMNS, "bien_formada", to_utc_date("enviada_at").alias("dia")
        )
        release.append(
            "landed_requests",
            parsed.filter("bien_formada").hint("rebalance", "dia"),
            partition_by=["dia"],
        )
        release.append("malformed_requests", parsed.filter("NOT bien_formada"))

    requests = stream_table(spark, data_dir, "solicitudes", files_per_batch)
    store = process_available_requests(
        requests, Store(spark, output_dir), "request_intake", ingest_batch
    )
    ingested = union_by_name(
        store.read("landed_requests"), store.read("malformed_requests")
    )
    return ingested.select("solicitud_id", "tipo", "enviada_at", "dia", "bien_formada")


def stream_ledger_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a copy of the invoice table from a single stream of new invoices, edits, disputes and payments.

    Requests apply in id order regardless of arrival order, so a late request can change the outcome of ones already
    processed. Each batch therefore replays all logged requests for the invoices it affects, starting from the source
    invoice table.
    """
    request_types = tuple(INVOICE_CHANGE_RULES)
    invoices, clients = read_tables(spark, data_dir, "facturas", "clientes")
    store = open_separate_output_store(spark, data_dir, output_dir)

    def apply_batch(batch: DataFrame, release: Release) -> None:
        new_events = pin(
            build_invoice_events(
                parse_requests(batch, *request_types),
                request_types,
                clients,
                keep=("recurso_id", "cuerpo"),
            )
        )
        logged_events = lookup_stored_rows(
            store, "ledger_request_log", new_events, "factura_id"
        )
        replayed = replay_events(
            pin(union_by_name(new_events, logged_events)), invoices, request_types
        )
        outcomes = replayed.outcomes.select(
            *(f"event.{name}" for name in ENVELOPE_COLUMNS), "factura_id", "outcome"
        )
        release.append("ledger_request_log", new_events)
        current_invoices = store.read("facturas") if "facturas" in store else invoices
        outcome_updates = outcomes.select("solicitud_id", "factura_id", "outcome")
        release.replace(
            facturas=merged(current_invoices, replayed.invoices, "factura_id"),
            ledger_outcomes=merged(
                store.get("ledger_outcomes"), outcome_updates, "solicitud_id"
            ),
        )
        rejected = outcomes.filter(f"NOT {IS_ACCEPTED}")
        if "ledger_quarantine" in store:
            rejected = union_by_name(
                rejected,
                store.read("ledger_quarantine").join(
                    outcomes, "solicitud_id", "left_anti"
                ),
            )
        release.replace(ledger_quarantine=rejected)

    requests = stream_table(spark, data_dir, "solicitudes", files_per_batch).filter(
        F.col("tipo").isin(*request_types)
    )
    process_available_requests(requests, store, "ledger_updates", apply_batch)
    applied_counts = summarise(
        store.read("ledger_outcomes").filter(IS_ACCEPTED),
        "factura_id",
        applied="count(*)",
    )
    return (
        store.read("facturas")
        .join(applied_counts, "factura_id", "left")
        .selectExpr(
            "factura_id",
            "cliente_id",
            "estado_factura",
            "fecha_emision",
            "fecha_vencimiento",
            "fecha_pago_real",
            "monto",
            "saldo_pendiente",
            "dias_mora_real",
            "coalesce(applied, 0) AS n_aplicadas",
        )
    )


def stream_event_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    to_history: bool = True,
) -> DataFrame:
    """Rescore an invoice as soon as a contact or promise for it is accepted, as of the event date.

    Features are computed from the ledger plus the accepted events received so far. Only affected invoices are scored.
    If ``to_history`` is set, the scores are also written to the prediction history that the queues read.
    """
    request_types = ("crear_gestion", "crear_promesa")
    model = get_production_model(spark, data_dir, model_dir)
    ledger = Ledger.read_rated(spark, data_dir)
    store = Store(spark, output_dir)
    key_columns = ["factura_id", "fecha_corte"]
    result_columns = [
        "dias_mora_observable",
        "predicted_class",
        "priority_score_0_100",
        "accion_codigo",
    ]

    def rescore_batch(batch: DataFrame, release: Release) -> None:
        contacts, promises = _build_accepted_events(
            parse_requests(batch, *request_types), ledger
        )
        release.append("streamed_contacts", conform_to_schema(contacts, "gestiones"))
        release.append(
            "streamed_promises", conform_to_schema(promises, "promesas_pago")
        )
        triggers = (
            union_by_name(
                with_sql(contacts, fecha_corte="fecha_gestion"),
                with_sql(promises, fecha_corte="fecha_promesa"),
            )
            .filter("request.recalculate IS NOT FALSE")
            .select("solicitud_id", *key_columns)
        )
        invoices_to_score = pin(get_affected_invoices(triggers, ledger.invoices))
        current_ledger = replace(
            ledger,
            contacts=union_by_name(ledger.contacts, release.read("streamed_contacts")),
            promises=union_by_name(ledger.promises, release.read("streamed_promises")),
        )
        scored = model.recommend(
            compute_live_features(
                invoices_to_score, current_ledger.around(invoices_to_score), few=True
            )
        )
        audit_columns = {"modelo_version": F.lit(model.version), "created_at": F.now()}
        scores = scored.select(
            *key_columns, "cliente_id", *result_columns, *PROBABILITY_COLUMNS
        )
        predictions = pin(triggers.join(scores, key_columns).withColumns(audit_columns))
        release.append("event_predictions", predictions)
        if to_history:
            PredictionHistory(data_dir, store).save(
                release, to_history_records(predictions, BY_EVENT)
            )

    requests = stream_table(spark, data_dir, "solicitudes", files_per_batch).filter(
        F.col("tipo").isin(*request_types)
    )
    process_available_requests(requests, store, "event_rescoring", rescore_batch)
    return store.read("event_predictions").select(
        "solicitud_id", *key_columns, *result_columns
    )


def get_affected_invoices(triggers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and ``fecha_corte`` in ``triggers``, excluding dates before the invoice was issued.

    ``triggers`` should already be materialized. Other invoices are filtered out at scan time to avoid shuffling them.
    """
    cutoffs = triggers.select("factura_id", "fecha_corte").distinct()
    pruned_invoices = narrowed(invoices, triggers.select("factura_id"))
    return cutoffs.join(pruned_invoices, "factura_id").filter(
        "fecha_corte >= fecha_emision"
    )


def _build_accepted_events(
    parsed: DataFrame, ledger: Ledger
) -> tuple[DataFrame, DataFrame]:
    """Return accepted contacts and promises. Ids derive from the request id, so they do not depend on arrival order."""
    contacts = validate_contact_requests(
        parsed.filter("tipo = 'crear_gestion'"), ledger.invoices
    )
    promises = validate_promises_against_tables(
        parsed.filter("tipo = 'crear_promesa'"), ledger.contacts, ledger.promises
    )
    build_id_expr = "format_string('{}%019d', solicitud_id)".format
    return (
        pin(
            with_sql(
                contacts.filter(IS_ACCEPTED),
                gestion_id=build_id_expr(CONTACT_ID_PREFIX),
            )
        ),
        pin(
            with_sql(
                promises.filter(IS_ACCEPTED),
                promesa_id=build_id_expr(PROMISE_ID_PREFIX),
            )
        ),
    )
