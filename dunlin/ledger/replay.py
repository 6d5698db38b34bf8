"""Replay requests against invoices in order, applying each to the state left by the previously accepted ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from dunlin.ledger.rules import (
    INVOICE_CHANGE_RULES,
    IS_ACCEPTED,
    build_outcome_sql,
    with_request_struct,
)
from dunlin.operators.fold import EVENTS_PER_CHUNK, fold_in_order
from dunlin.operators.frames import join_lookup, narrowed, union_by_name, with_sql

GENERATED_INVOICE_PREFIX = "FACAPP"

# SQL for the target invoice id of each request type. An invoice created without an id derives one from the request id.
_TARGET_ID_EXPRS = {
    "crear_factura": f"coalesce(nullif(body.factura_id, ''), '{GENERATED_INVOICE_PREFIX}' || solicitud_id)",
    "editar_factura": "recurso_id",
    "registrar_pago": "body.factura_id",
    "crear_gestion": "body.factura_id",
}


class ReplayResult(NamedTuple):
    """The final state of each invoice targeted by a request, and the ``outcome`` of each request."""

    invoices: DataFrame
    outcomes: DataFrame


def build_invoice_events(
    parsed_df: DataFrame,
    request_types: Sequence[str],
    clients_df: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert parsed requests to ``event`` structs, including the ``keep`` columns, keyed by target ``factura_id``.

    ``clients_df`` is required for requests that create invoices.
    """
    target_cases = " ".join(
        f"WHEN '{request_type}' THEN {_TARGET_ID_EXPRS[request_type]}"
        for request_type in request_types
    )
    requests_df = with_sql(parsed_df, target=f"CASE tipo {target_cases} END")
    extra_cols = ["target", *keep]
    if clients_df is not None:
        known_clients_df = narrowed(
            clients_df, parsed_df.select("body.cliente_id")
        ).selectExpr("cliente_id", "true AS client_known")
        requests_df = join_lookup(
            with_sql(requests_df, cliente_id="body.cliente_id"),
            known_clients_df,
            "cliente_id",
        )
        extra_cols.append("client_known")
    return with_request_struct(requests_df, *extra_cols).selectExpr(
        "target AS factura_id", "solicitud_id", "request AS event"
    )


def replay_events(
    events_df: DataFrame,
    invoices_df: DataFrame,
    request_types: Sequence[str],
    events_per_chunk: int = EVENTS_PER_CHUNK,
) -> ReplayResult:
    """Apply events from ``build_invoice_events`` in ``solicitud_id`` order.

    Materialize the events with ``pin`` first unless they are cheap to read.
    """
    outcome_cases = " ".join(
        f"WHEN '{request_type}' THEN {build_outcome_sql(INVOICE_CHANGE_RULES[request_type].checks)}"
        for request_type in request_types
    )
    result_cases = " ".join(
        f"WHEN '{request_type}' THEN struct({', '.join(f'{expr} AS {name}' for name, expr in INVOICE_CHANGE_RULES[request_type].result.items())})"
        for request_type in request_types
    )
    step_sql = f"""(invoice, request) -> transform(
        array(CASE request.tipo {outcome_cases} END),
        outcome -> struct(if({IS_ACCEPTED}, CASE request.tipo {result_cases} END, invoice) AS state, outcome AS outcome)
    )[0]"""
    is_replayable = "event.bien_formada AND factura_id IS NOT NULL"
    initial_states_df = narrowed(
        invoices_df, events_df.select("factura_id")
    ).selectExpr("factura_id", "struct(*) AS state")
    fold_result = fold_in_order(
        initial_states_df,
        events_df.filter(is_replayable),
        "factura_id",
        "solicitud_id",
        step_sql,
        events_per_chunk,
    )
    invalid_df = with_sql(
        events_df.filter(f"NOT ({is_replayable})"),
        outcome="if(event.bien_formada, 'unknown_invoice', 'malformed')",
    )
    return ReplayResult(
        fold_result.states.select("state.*").filter("factura_id IS NOT NULL"),
        union_by_name(fold_result.outcomes, invalid_df).select(
            "event.solicitud_id", "factura_id", "outcome", "event"
        ),
    )
