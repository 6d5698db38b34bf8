"""Validation rules for requests, and the invoice updates that accepted requests produce.

Rules are SQL expressions over two structs: ``request`` (see ``with_request_struct``) and ``invoice``, the current
invoice state. The same SQL therefore works in a join that validates a whole batch and in a fold that applies requests
sequentially. Checks map each rejection reason to its condition; the first condition that holds determines the outcome.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from dunlin.catalogs import (
    CHANNEL_LABELS,
    CONTACT_RESULTS,
    DISPUTE_RESULT,
    INVOICE_STATES,
    NO_CONTACT_RESULTS,
    REASON_LABELS,
    WITHDRAWN_STATES,
)
from dunlin.functions.common import to_sql_list
from dunlin.operators.frames import join_lookup, narrowed, with_sql
from dunlin.sources.requests import EDITABLE_FIELDS
from dunlin.sources.schemas import SCHEMAS

ACCEPTED = "accepted"
IS_ACCEPTED = f"outcome = '{ACCEPTED}'"


class ChangeRule(NamedTuple):
    """The validation checks for one request type, and the SQL for each invoice column after a request is accepted."""

    checks: Mapping[str, str]
    result: Mapping[str, str]


def with_request_struct(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a ``request`` struct containing the request metadata, its body fields and ``extra_cols``."""
    fields = (
        "solicitud_id",
        "enviada_at",
        "tipo",
        "bien_formada",
        "nulled",
        "body.*",
        *extra_cols,
    )
    return with_sql(parsed_df, request=f"struct({', '.join(fields)})")


def with_invoice_struct(requests_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Add the ``request`` struct and the ``invoice`` referenced by its body, which is null if there is no match."""
    keyed_df = with_sql(with_request_struct(requests_df), factura_id="body.factura_id")
    candidates_df = narrowed(invoices_df, keyed_df.select("factura_id"))
    return join_lookup(
        keyed_df,
        candidates_df.selectExpr("factura_id", "struct(*) AS invoice"),
        "factura_id",
    )


def build_outcome_sql(checks: Mapping[str, str]) -> str:
    """Build SQL that returns the first failed check, starting with ``malformed``, or ``accepted`` if all pass."""
    failure_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return f"CASE WHEN NOT request.bien_formada THEN 'malformed' {failure_cases} ELSE '{ACCEPTED}' END"


def _build_invoice_exprs(**overrides: str) -> dict[str, str]:
    return (
        {name: f"invoice.{name}" for name in SCHEMAS["facturas"]}
        | {"updated_at": "request.enviada_at"}
        | overrides
    )


def _close_if_paid(invoice_exprs: dict[str, str]) -> dict[str, str]:
    payment_date = invoice_exprs["fecha_pago_real"]
    paid_exprs = {
        "estado_factura": "'pagada'",
        "saldo_pendiente": "0D",
        "dias_mora_real": f"greatest(datediff({payment_date}, {invoice_exprs['fecha_vencimiento']}), 0)",
    }
    return invoice_exprs | {
        name: f"if({payment_date} IS NULL, {invoice_exprs[name]}, {expr})"
        for name, expr in paid_exprs.items()
    }


_UNKNOWN_INVOICE = "invoice.factura_id IS NULL"
_BAD_VALUE = (
    "request.monto <= 0 OR request.condicion_dias < 0 OR request.saldo_pendiente < 0"
)

# Constraint violations for a created or edited invoice. Placeholders are filled with its column expressions.
_BAD_DATES = (
    "{fecha_vencimiento} < {fecha_emision} OR {fecha_pago_real} < {fecha_emision}"
)
_BAD_STATE = (
    f"request.estado_factura NOT IN {to_sql_list(INVOICE_STATES)}"
    " OR ({estado_factura} = 'pagada' AND {fecha_pago_real} IS NULL)"
)
_BALANCE_OVER_AMOUNT = "{saldo_pendiente} > {monto}"


def _build_create_rule() -> ChangeRule:
    is_withdrawn = f"request.estado_factura IN {to_sql_list(WITHDRAWN_STATES)}"
    term_days = "datediff(request.fecha_vencimiento, request.fecha_emision)"
    submitted_exprs = _build_invoice_exprs(
        **{name: f"request.{name}" for name in EDITABLE_FIELDS}
    ) | {
        "factura_id": "request.target",
        "condicion_dias": f"coalesce(request.condicion_dias, {term_days})",
        "saldo_pendiente": f"coalesce(request.saldo_pendiente, if({is_withdrawn}, 0D, request.monto))",
        "estado_factura": "coalesce(request.estado_factura, 'abierta')",
        "target_mora": "string(NULL)",
        "dias_mora_real": "int(NULL)",
    }
    created_exprs = _close_if_paid(submitted_exprs)
    checks = {
        "bad_value": _BAD_VALUE,
        "bad_dates": _BAD_DATES.format_map(created_exprs),
        "unknown_client": "request.client_known IS NULL",
        "duplicate_id": "invoice.factura_id IS NOT NULL",
        "bad_state": _BAD_STATE.format_map(created_exprs),
        "balance_over_amount": _BALANCE_OVER_AMOUNT.format_map(created_exprs),
    }
    return ChangeRule(checks, created_exprs)


def _build_edit_rule() -> ChangeRule:
    merged_exprs = _build_invoice_exprs(
        **{
            name: f"coalesce(request.{name}, invoice.{name})"
            for name in EDITABLE_FIELDS
        }
    )
    payment_date = f"if(array_contains(request.nulled, 'fecha_pago_real'), NULL, {merged_exprs['fecha_pago_real']})"
    edited_exprs = _close_if_paid(merged_exprs | {"fecha_pago_real": payment_date})
    non_nullable_fields = to_sql_list(
        name for name in EDITABLE_FIELDS if name != "fecha_pago_real"
    )
    checks = {
        "unknown_invoice": _UNKNOWN_INVOICE,
        "null_not_allowed": f"arrays_overlap(request.nulled, array{non_nullable_fields})",
        "bad_value": _BAD_VALUE,
        "other_client": "request.cliente_id != invoice.cliente_id",
        "bad_dates": _BAD_DATES.format_map(edited_exprs),
        "bad_state": _BAD_STATE.format_map(edited_exprs),
        "balance_over_amount": _BALANCE_OVER_AMOUNT.format_map(edited_exprs),
    }
    return ChangeRule(checks, edited_exprs)


OPENS_DISPUTE = (
    f"(request.resultado = '{DISPUTE_RESULT}' AND invoice.estado_factura != 'pagada')"
)

INVOICE_CHANGE_RULES = {
    "crear_factura": _build_create_rule(),
    "editar_factura": _build_edit_rule(),
    "registrar_pago": ChangeRule(
        {
            "unknown_invoice": _UNKNOWN_INVOICE,
            "before_issue": "request.fecha_pago < invoice.fecha_emision",
        },
        _close_if_paid(_build_invoice_exprs(fecha_pago_real="request.fecha_pago")),
    ),
    "crear_gestion": ChangeRule(
        {
            "unknown_invoice": _UNKNOWN_INVOICE,
            "bad_channel": f"request.canal NOT IN {to_sql_list(CHANNEL_LABELS)}",
            "bad_result": f"""if(request.contacto_exitoso, request.resultado NOT IN {to_sql_list(CONTACT_RESULTS)},
                request.resultado NOT IN {to_sql_list(NO_CONTACT_RESULTS)})""",
            "before_issue": "request.fecha_gestion < invoice.fecha_emision",
            "after_payment": "request.fecha_gestion > invoice.fecha_pago_real",
            "bad_reason": f"request.motivo_no_pago NOT IN {to_sql_list(REASON_LABELS)}",
            "reason_not_allowed": """request.motivo_no_pago IS NOT NULL AND (NOT request.contacto_exitoso
                OR request.fecha_gestion <= invoice.fecha_vencimiento OR request.resultado = 'pagado')""",
        },
        _build_invoice_exprs(
            estado_factura=f"if({OPENS_DISPUTE}, 'en_disputa', invoice.estado_factura)",
            updated_at=f"if({OPENS_DISPUTE}, request.enviada_at, invoice.updated_at)",
        ),
    ),
}


def changed_invoices(accepted_df: DataFrame, request_type: str) -> DataFrame:
    """Return the invoice rows produced by applying accepted requests of one type."""
    return accepted_df.selectExpr(
        *(
            f"{expr} AS {name}"
            for name, expr in INVOICE_CHANGE_RULES[request_type].result.items()
        )
    )
