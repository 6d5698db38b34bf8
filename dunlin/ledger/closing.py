"""Apply change requests of all types in a single order, so that each sees the effects of the earlier ones.

Invoices never depend on contacts or promises, and contacts never depend on promises. The tables are therefore updated
in sequence, and a request's id determines which rows of the upstream tables are visible to it.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.ledger.records import (
    CONTACT_FIELDS,
    CONTACT_ID_PREFIX,
    PROMISE_ID_PREFIX,
    SETTLEMENT_EXPRS,
    validate_promise_updates,
    validate_promise_requests,
    with_sequential_id,
)
from dunlin.ledger.replay import build_invoice_events, replay_events
from dunlin.ledger.rules import INVOICE_CHANGE_RULES, IS_ACCEPTED
from dunlin.operators.frames import join_lookup, narrowed, union_by_name, with_sql
from dunlin.operators.ordered import RangeBlocks, scan_aggregates, last_per_group
from dunlin.sources.ledger import Ledger
from dunlin.sources.requests import (
    ENVELOPE_COLUMNS,
    deduplicate_requests,
    parse_requests,
)
from dunlin.sources.tables import conform_to_schema
from dunlin.sources.workspace import pin

CHANGE_REQUEST_TYPES = (*INVOICE_CHANGE_RULES, "crear_promesa", "editar_promesa")


class LedgerUpdateResult(NamedTuple):
    """The updated ledger, the ``rejected`` requests with their outcome, and the effects of the accepted requests.

    ``changes`` holds only the inserted or updated rows. ``invoice_events`` holds the accepted invoice requests.
    ``promise_versions`` holds each version of a promise, either pre-existing or written by the request in ``turn``,
    along with the next payment on its invoice.
    """

    ledger: Ledger
    rejected: DataFrame
    changes: Ledger
    invoice_events: DataFrame
    promise_versions: DataFrame


def apply_requests(ledger: Ledger, requests: DataFrame) -> LedgerUpdateResult:
    """Deduplicate the change requests and apply them in ``solicitud_id`` order."""
    parsed_requests = parse_requests(
        deduplicate_requests(requests, *CHANGE_REQUEST_TYPES), *CHANGE_REQUEST_TYPES
    )
    event_types = tuple(INVOICE_CHANGE_RULES)
    events = pin(
        build_invoice_events(
            parsed_requests.filter(F.col("tipo").isin(*event_types)),
            event_types,
            ledger.clients,
        )
    )
    replay_result = replay_events(events, ledger.invoices, event_types)
    accepted_events = pin(replay_result.outcomes.filter(IS_ACCEPTED))

    new_contacts = _build_new_contacts(accepted_events, replay_result.invoices, ledger)
    contacts = union_by_name(
        ledger.contacts, conform_to_schema(new_contacts, "gestiones")
    )
    promise_requests = _exclude_future_contacts(
        parsed_requests.filter("tipo = 'crear_promesa'"), new_contacts
    )
    validated_promises = pin(
        validate_promise_requests(promise_requests, contacts, ledger.promises)
    )
    new_promises = with_sequential_id(
        validated_promises.filter(IS_ACCEPTED),
        PROMISE_ID_PREFIX,
        ledger.promises,
        "promesa_id",
    )
    promises = union_by_name(
        ledger.promises,
        new_promises.selectExpr(*ledger.promises.columns, "solicitud_id AS entered_by"),
    )
    update_requests = parsed_requests.filter("tipo = 'editar_promesa'")
    target_promises = narrowed(
        promises, update_requests.selectExpr("recurso_id AS promesa_id")
    )
    validated_updates = pin(validate_promise_updates(update_requests, target_promises))
    updated_promises = join_lookup(
        validated_updates.filter(IS_ACCEPTED),
        target_promises.drop(*SETTLEMENT_EXPRS),
        "promesa_id",
        how="inner",
    )
    payments = accepted_events.filter("event.tipo = 'registrar_pago'")
    versions = _build_promise_versions(
        ledger.promises, union_by_name(new_promises, updated_promises), payments
    )

    outcomes = union_by_name(
        *(
            df.select("solicitud_id", "outcome")
            for df in (replay_result.outcomes, validated_promises, validated_updates)
        )
    )
    rejected = parsed_requests.select(*ENVELOPE_COLUMNS).join(
        outcomes.filter(f"NOT {IS_ACCEPTED}"), "solicitud_id"
    )
    changes = replace(
        ledger,
        invoices=conform_to_schema(replay_result.invoices, "facturas"),
        contacts=conform_to_schema(new_contacts, "gestiones"),
        promises=_settle_promises(last_per_group(versions, ["turn"], ["promesa_id"])),
    )
    return LedgerUpdateResult(
        ledger.with_changes(changes), rejected, changes, accepted_events, versions
    )


def _build_new_contacts(
    accepted_events: DataFrame, changed_invoices: DataFrame, ledger: Ledger
) -> DataFrame:
    """Build and materialize the accepted contacts, with days late based on the due date in effect at creation."""
    events = with_sql(accepted_events, due_then="event.fecha_vencimiento")
    forward_filled = RangeBlocks(events, ["factura_id"], ["solicitud_id"]).scan(
        events, lambda df, window: scan_aggregates(df, window, latest=["due_then"])
    )
    original_due_dates = narrowed(
        ledger.invoices.select("factura_id", "fecha_vencimiento"),
        accepted_events.select("factura_id"),
    )
    invoices = changed_invoices.select("factura_id", "cliente_id").join(
        original_due_dates, "factura_id", "left"
    )
    new_contacts = join_lookup(
        forward_filled.filter("event.tipo = 'crear_gestion'"), invoices, "factura_id"
    ).selectExpr(
        "solicitud_id",
        "outcome",
        "factura_id",
        "cliente_id",
        *(f"event.{name}" for name in CONTACT_FIELDS),
        "greatest(datediff(event.fecha_gestion, coalesce(due_then, fecha_vencimiento)), 0) AS dias_mora_en_gestion",
        "event.enviada_at AS created_at",
    )
    return with_sequential_id(
        pin(new_contacts), CONTACT_ID_PREFIX, ledger.contacts, "gestion_id"
    )


def _exclude_future_contacts(
    promise_requests: DataFrame, new_contacts: DataFrame
) -> DataFrame:
    """Null out ``body.gestion_id`` where it references a contact created by a later request, and materialize."""
    contact_lookup = new_contacts.selectExpr("gestion_id", "solicitud_id AS entered_by")
    joined = join_lookup(
        with_sql(promise_requests, gestion_id="body.gestion_id"),
        contact_lookup,
        "gestion_id",
    )
    masked_body = F.col("body").withField(
        "gestion_id", F.expr("if(entered_by > solicitud_id, NULL, gestion_id)")
    )
    return pin(joined.withColumn("body", masked_body).select(promise_requests.columns))


def _build_promise_versions(
    existing_promises: DataFrame, new_versions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Union ``new_versions`` with the existing promises that a payment may settle, and attach the next payment.

    The result is materialized.
    """
    paid_invoice_ids = payments.select("factura_id")
    active_promises = narrowed(
        existing_promises.filter("estado_promesa = 'activa'"), paid_invoice_ids
    )
    affected_promises = join_lookup(
        active_promises, paid_invoice_ids.distinct(), "factura_id", how="left_semi"
    )
    payment_columns = {
        "paid_by": "solicitud_id",
        "paid_on": "event.fecha_pago",
        "booked_at": "event.enviada_at",
    }
    timeline = pin(
        union_by_name(
            affected_promises,
            new_versions.selectExpr(*existing_promises.columns, "solicitud_id AS turn"),
            with_sql(payments, turn="solicitud_id", **payment_columns).select(
                "factura_id", "turn", *payment_columns
            ),
        )
    )
    with_next_payment = RangeBlocks(
        timeline, ["factura_id"], ["turn", "promesa_id"]
    ).scan(
        timeline,
        lambda df, window: scan_aggregates(df, window, latest=list(payment_columns)),
        descending=True,
    )
    return pin(with_next_payment.filter("promesa_id IS NOT NULL"))


def _settle_promises(versions: DataFrame) -> DataFrame:
    """Settle each promise that is still active using the next payment on its invoice, if any."""
    should_settle = "estado_promesa = 'activa' AND paid_by IS NOT NULL"
    update_exprs = {
        name: f"if({should_settle}, {value}, {name})"
        for name, value in SETTLEMENT_EXPRS.items()
    }
    return conform_to_schema(with_sql(versions, **update_exprs), "promesas_pago")
