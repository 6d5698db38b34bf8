"""Jobs that apply change requests to invoices and promises, and identify the scores they invalidate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.common import to_sql_list, to_utc_date
from dunlin.functions.cutoff import is_withdrawn
from dunlin.ledger.edits import EDIT, EditReplay, outdating_edits
from dunlin.ledger.intake import SETTLED_PROMISES, RequestBatch
from dunlin.ledger.records import SETTLEMENT_EXPRS, validate_promise_updates
from dunlin.ledger.rules import (
    INVOICE_CHANGE_RULES,
    IS_ACCEPTED,
    changed_invoices,
    build_outcome_sql,
    with_invoice_struct,
)
from dunlin.models.history import PredictionHistory, read_history
from dunlin.operators.frames import (
    merged,
    narrowed,
    union_by_name,
    summarise,
    run_concurrently,
    with_sql,
)
from dunlin.sources.requests import deduplicate_requests, parse_requests
from dunlin.sources.store import Store
from dunlin.sources.tables import conform_to_schema, read_tables
from dunlin.sources.workspace import pin

# Request types that trigger rescoring. All except invoice edits also change the client's history, and therefore
# affect its other invoices.
RESCORING_EVENTS = (
    "editar_factura",
    "crear_gestion",
    "registrar_pago",
    "crear_promesa",
    "editar_promesa",
)

_OUTCOME_COUNTS = {
    "n_aceptadas": f"count_if({IS_ACCEPTED})",
    "n_rechazadas": f"count_if(NOT {IS_ACCEPTED})",
}


def merge_invoice_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial edits into the invoices in order, validating each result, and delete invalidated predictions.

    Late-arriving edits are replayed in request id order. Nothing is written if there are no new edits.
    """
    batch = RequestBatch(spark, data_dir, output_dir, EDIT, "facturas")
    if not batch.is_up_to_date():
        (invoices,) = batch.tables
        replay = EditReplay(batch.pending, invoices, batch.store)
        invalidating_edits = outdating_edits(replay.outcomes).join(
            batch.pending, "solicitud_id", "left_semi"
        )
        with batch.applying(
            replay.outcomes.drop("event"), replay.judged_again
        ) as release:
            release.replace(facturas=merged(invoices, replay.invoices, "factura_id"))
            replay.remember(release)
            PredictionHistory(data_dir, batch.store, invalidating_edits).save(release)
    outcome_counts = summarise(batch.journal(), "factura_id", **_OUTCOME_COUNTS)
    prediction_counts = summarise(
        read_history(spark, data_dir, batch.store),
        "factura_id",
        n_predicciones="count(*)",
    )
    return _with_counts(
        batch.store.read("facturas"), "factura_id", outcome_counts, prediction_counts
    ).select(
        "factura_id",
        "fecha_emision",
        "fecha_vencimiento",
        "fecha_pago_real",
        "condicion_dias",
        "monto",
        "saldo_pendiente",
        "estado_factura",
        "dias_mora_real",
        *_OUTCOME_COUNTS,
        "n_predicciones",
    )


def merge_promise_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge status updates into the promises. The valid update with the highest id wins regardless of arrival order."""
    batch = RequestBatch(spark, data_dir, output_dir, "editar_promesa", "promesas_pago")
    (promises,) = batch.tables
    target_promises = narrowed(
        promises, batch.pending.selectExpr("recurso_id AS promesa_id")
    )
    validated = pin(validate_promise_updates(batch.pending, target_promises))
    latest_updates = batch.latest_accepted(validated, "promesa_id")
    updated = target_promises.drop("estado_promesa", "se_cumplio", "updated_at").join(
        latest_updates, "promesa_id"
    )
    with batch.applying(validated) as release:
        release.replace(
            promesas_pago=merged(
                promises, pin(conform_to_schema(updated, "promesas_pago")), "promesa_id"
            )
        )
    outcome_counts = summarise(batch.journal(), "promesa_id", **_OUTCOME_COUNTS)
    return _with_counts(
        batch.store.read("promesas_pago"), "promesa_id", outcome_counts
    ).select(
        "promesa_id", "estado_promesa", "se_cumplio", "updated_at", *_OUTCOME_COUNTS
    )


def apply_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply payments. An invoice's first payment settles its active promises, and its last sets the payment date."""
    request_type = "registrar_pago"
    batch = RequestBatch(
        spark, data_dir, output_dir, request_type, "facturas", "promesas_pago"
    )
    invoices, promises = batch.tables
    validated = pin(
        with_invoice_struct(batch.pending, invoices).selectExpr(
            "solicitud_id",
            f"{build_outcome_sql(INVOICE_CHANGE_RULES[request_type].checks)} AS outcome",
            "factura_id",
            "request",
            "invoice",
        )
    )
    settled_promises, paid_invoices = run_concurrently(
        spark,
        lambda: pin(
            _settle_promises(
                narrowed(promises, validated.select("factura_id")),
                validated,
                batch.store,
            )
        ),
        lambda: pin(
            changed_invoices(
                batch.latest_accepted(validated, "factura_id"), request_type
            )
        ),
    )
    audit_columns = (
        "promesa_id",
        "factura_id",
        "se_cumplio",
        "first_id AS settled_by",
        "updated_at AS settled_at",
    )
    with batch.applying(validated.drop("request", "invoice")) as release:
        release.replace(
            facturas=merged(invoices, paid_invoices, "factura_id"),
            promesas_pago=merged(
                promises,
                conform_to_schema(settled_promises, "promesas_pago"),
                "promesa_id",
            ),
            **{
                SETTLED_PROMISES: merged(
                    batch.store.get(SETTLED_PROMISES),
                    settled_promises.selectExpr(*audit_columns),
                    "promesa_id",
                )
            },
        )
    payment_counts = summarise(
        batch.journal().filter(IS_ACCEPTED), "factura_id", n_pagos="count(*)"
    )
    settlement_counts = summarise(
        batch.store.read(SETTLED_PROMISES),
        "factura_id",
        promesas_cumplidas="count_if(se_cumplio)",
        promesas_incumplidas="count_if(NOT se_cumplio)",
    )
    return _with_counts(
        batch.store.read("facturas"), "factura_id", payment_counts, settlement_counts
    ).select(
        "factura_id",
        "estado_factura",
        "fecha_pago_real",
        "saldo_pendiente",
        "dias_mora_real",
        "n_pagos",
        "promesas_cumplidas",
        "promesas_incumplidas",
    )


def recalculation_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open invoices that need rescoring each day because of invoice-level or client-level events."""
    requests, invoices, contacts, promises = read_tables(
        spark, data_dir, "solicitudes", "facturas", "gestiones", "promesas_pago"
    )
    parsed = parse_requests(
        deduplicate_requests(requests, *RESCORING_EVENTS), *RESCORING_EVENTS
    )
    well_formed = parsed.filter("bien_formada").withColumn(
        "dia", to_utc_date("enviada_at")
    )

    def select_events(key: str, source_column: str, *request_types: str) -> DataFrame:
        return well_formed.filter(f"tipo IN {to_sql_list(request_types)}").selectExpr(
            "dia", "tipo", f"{source_column} AS {key}"
        )

    events = union_by_name(
        select_events("factura_id", "recurso_id", "editar_factura"),
        select_events(
            "factura_id", "body.factura_id", "crear_gestion", "registrar_pago"
        ),
        select_events("gestion_id", "body.gestion_id", "crear_promesa").join(
            contacts, "gestion_id"
        ),
        select_events("promesa_id", "recurso_id", "editar_promesa").join(
            promises, "promesa_id"
        ),
    )
    event_counts = summarise(
        events,
        "dia",
        "factura_id",
        events="count(*)",
        edits="count_if(tipo = 'editar_factura')",
    )
    is_open = F.col("fecha_pago_real").isNull() & ~is_withdrawn()
    per_invoice = pin(
        event_counts.join(
            invoices.select("factura_id", "cliente_id", is_open.alias("is_open")),
            "factura_id",
        )
    )
    # Aggregate events per client and day before the fan-out join, so each invoice gets one row per day.
    per_client = summarise(
        per_invoice, "dia", "cliente_id", n="sum(events - edits)"
    ).filter("n > 0")
    affected = union_by_name(
        invoices.filter(is_open)
        .join(per_client, "cliente_id")
        .selectExpr("dia", "factura_id", "n", "false AS own"),
        per_invoice.filter("is_open").selectExpr(
            "dia", "factura_id", "edits AS n", "true AS own"
        ),
    )
    return summarise(
        affected,
        "dia",
        "factura_id",
        alcance="if(bool_or(own), 'factura', 'cliente')",
        n_eventos="sum(n)",
    )


def _settle_promises(
    promises: DataFrame, payments: DataFrame, store: Store
) -> DataFrame:
    """Settle the active promises of paid invoices. A late-arriving payment overrides a settlement by a higher id."""
    first_payments = summarise(
        payments.filter(IS_ACCEPTED),
        "factura_id",
        first_id="min(solicitud_id)",
        paid_on="min_by(request.fecha_pago, solicitud_id)",
        booked_at="min_by(request.enviada_at, solicitud_id)",
    )
    candidates = promises.join(first_payments, "factura_id")
    needs_settlement = "estado_promesa = 'activa'"
    if SETTLED_PROMISES in store:
        previous_settlements = store.read(SETTLED_PROMISES).select(
            "promesa_id", "settled_by", "settled_at"
        )
        candidates = candidates.join(previous_settlements, "promesa_id", "left")
        needs_settlement += " OR (first_id < settled_by AND updated_at = settled_at)"
    return with_sql(candidates.filter(needs_settlement), **SETTLEMENT_EXPRS)


def _with_counts(df: DataFrame, key: str, *count_dfs: DataFrame) -> DataFrame:
    for count_df in count_dfs:
        df = df.join(count_df, key, "left").fillna(0, count_df.drop(key).columns)
    return df
