"""Sequential reference implementation of the request rules, used to verify the distributed jobs."""

import json
from datetime import date


def _mark_paid(invoice):
    if not invoice["fecha_pago_real"]:
        return invoice
    days_late = max((invoice["fecha_pago_real"] - invoice["fecha_vencimiento"]).days, 0)
    return invoice | {
        "estado_factura": "pagada",
        "saldo_pendiente": 0,
        "dias_mora_real": days_late,
    }


def _has_invalid_value(payload):
    return (
        payload.get("monto", 1) <= 0
        or payload.get("condicion_dias", 0) < 0
        or payload.get("saldo_pendiente", 0) < 0
    )


def _has_invalid_dates(invoice):
    return (
        min(invoice["fecha_vencimiento"], invoice["fecha_pago_real"] or date.max)
        < invoice["fecha_emision"]
    )
