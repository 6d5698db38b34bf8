"""Test the boundary values of every action rule, and the views that explain the actions."""

from datetime import timedelta

import pytest

from dunlin.defaults import CUTOFF_DATE
from dunlin.functions.actions import (
    ACTION_DESCRIPTIONS,
    ACTIONS,
    OVERDUE_RULES,
    PREVENTIVE_RULES,
    RULE_REASONS,
    with_action,
)
from dunlin.operators.frames import create_small_table, with_sql
from dunlin.plans.operations.queues import filtered_queue, queue_search
from dunlin.plans.operations.recommendations import action_rule_catalog
from tests.support import create_dataset

# An invoice that matches no rule other than the default.
BASELINE_INVOICE = {
    "days_left": 30,
    "estado_factura": "abierta",
    "fecha_pago_real": None,
    "rating_estrellas": 4,
    "predicted_class": "on_time",
    "any_late_probability": 0,
    "high_risk_probability": 0,
    "priority_score_0_100": 0,
    "tiene_disputa_activa": 0,
    "tiene_promesa_activa": 0,
    "tiene_garantia": 0,
    "cliente_nuevo": 0,
    "sin_gestion_previa": 0,
    "num_no_contesta_cons": 0,
    "tasa_contacto_cliente": 0.5,
    "num_gestiones_factura": 1,
    "num_promesas_rotas": 0,
    "ratio_monto": 1,
    "monto": 100,
}

# Each case is (rule, {column: (matching boundary value, nearest non-matching value)}).
BOUNDARY_CASES = [
    ("factura_cerrada", {"estado_factura": ("castigada", "en_disputa")}),
    ("factura_pagada", {"fecha_pago_real": (CUTOFF_DATE, CUTOFF_DATE + timedelta(1))}),
    (
        "disputa_activa",
        {"tiene_disputa_activa": (1, 0), "estado_factura": ("abierta", "anulada")},
    ),
    (
        "mora_60_alto_riesgo_rating_bajo",
        {
            "days_left": (-60, -59),
            "high_risk_probability": (0.7, 0.69),
            "rating_estrellas": (2, None),
        },
    ),
    ("mora_60_con_garantia", {"days_left": (-60, -59), "tiene_garantia": (1, 0)}),
    ("mora_60", {"days_left": (-60, -59)}),
    (
        "mora_31_riesgo_o_no_contacto",
        {"days_left": (-31, -30), "high_risk_probability": (0.6, 0.59)},
    ),
    (
        "mora_31_riesgo_o_no_contacto",
        {"days_left": (-59, -60), "num_no_contesta_cons": (2, 1)},
    ),
    ("mora_15_riesgo", {"days_left": (-15, -14), "rating_estrellas": (2, 3)}),
    ("mora_15_riesgo", {"days_left": (-15, -14), "high_risk_probability": (0.5, 0.49)}),
    ("mora_8", {"days_left": (-8, -7)}),
    ("mora_inicial", {"days_left": (-1, 0)}),
    ("promesa_activa", {"tiene_promesa_activa": (1, 0), "days_left": (0, -1)}),
    ("vence_3_riesgo", {"days_left": (3, 4), "any_late_probability": (0.6, 0.59)}),
    (
        "vence_7_riesgo_rating",
        {
            "days_left": (7, 8),
            "any_late_probability": (0.5, 0.49),
            "rating_estrellas": (None, 4),
        },
    ),
    (
        "vence_7_pred_no_plazo",
        {"days_left": (7, 8), "predicted_class": ("+30", "on_time")},
    ),
    (
        "vence_14_high_risk",
        {"days_left": (14, 15), "high_risk_probability": (0.5, 0.49)},
    ),
    (
        "cliente_nuevo_riesgo",
        {"cliente_nuevo": (1, 0), "any_late_probability": (0.5, 0.49)},
    ),
    (
        "sin_gestion_score_alto",
        {"sin_gestion_previa": (1, 0), "priority_score_0_100": (60, 59.99)},
    ),
    ("contactabilidad_baja", {"num_no_contesta_cons": (3, 2)}),
    (
        "contactabilidad_baja",
        {"tasa_contacto_cliente": (0.29, 0.3), "num_gestiones_factura": (2, 1)},
    ),
    (
        "promesas_rotas_riesgo",
        {"num_promesas_rotas": (2, 1), "any_late_probability": (0.5, 0.49)},
    ),
    (
        "monto_alto_score",
        {"priority_score_0_100": (70, 69.99), "ratio_monto": (1.5, 1.49)},
    ),
    (
        "monto_alto_score",
        {"priority_score_0_100": (70, 69.99), "monto": (20000, 19999.99)},
    ),
    ("score_80", {"priority_score_0_100": (80, 79.99)}),
    ("score_60", {"priority_score_0_100": (60, 59.99)}),
    ("score_40", {"priority_score_0_100": (40, 39.99)}),
    ("default", {"priority_score_0_100": (39.99, 40)}),
]


def test_rules_match_at_boundary_and_not_beyond(spark):
    cases = []
    for rule, boundaries in BOUNDARY_CASES:
        matching_invoice = BASELINE_INVOICE | {
            name: value for name, (value, _) in boundaries.items()
        }
        cases += [(rule, True, *matching_invoice.values())]
        cases += [
            (rule, False, *(matching_invoice | {name: non_matching}).values())
            for name, (_, non_matching) in boundaries.items()
        ]
    dtypes = dict.fromkeys(BASELINE_INVOICE, "double") | {
        "days_left": "int",
        "fecha_pago_real": "date",
    }
    dtypes |= {"estado_factura": "string", "predicted_class": "string"}
    schema = ", ".join(
        [
            "tried string",
            "holds boolean",
            *(f"{name} {dtype}" for name, dtype in dtypes.items()),
        ]
    )
    invoices_df = with_sql(
        create_small_table(spark, cases, schema),
        fecha_corte=f"DATE '{CUTOFF_DATE}'",
        fecha_vencimiento=f"date_add(DATE '{CUTOFF_DATE}', days_left)",
        dias_mora_observable="greatest(-days_left, 0)",
    )
    assert (
        with_action(invoices_df).filter("holds != (nombre_regla = tried)").collect()
        == []
    )


def test_rule_reasons_and_action_descriptions_are_complete_and_unique():
    assert (
        {rule.name for rule in OVERDUE_RULES + PREVENTIVE_RULES}
        == set(RULE_REASONS)
        == set(dict(BOUNDARY_CASES))
    )
    assert [code for code, *_ in ACTIONS] == list(ACTION_DESCRIPTIONS)
    for texts in (RULE_REASONS, ACTION_DESCRIPTIONS):
        assert len(set(texts.values())) == len(texts)


def test_catalog_joins_actions_with_their_rules(spark, sample, tmp_path):
    rules = [
        (1, "SIN_ACCION", 5),
        (2, "SIN_ACCION", 9),
        (3, "sin_accion", 1),
        (4, "SIN_ACCION", 5),
    ]
    rows = [
        dict(zip(("regla_id", "accion_codigo", "prioridad_regla"), rule))
        for rule in rules
    ]
    data_dir = create_dataset(tmp_path, sample, reglas_accion_sugerida=rows)
    catalog_rows = action_rule_catalog(spark, data_dir).orderBy("orden").collect()
    assert [row.orden for row in catalog_rows] == list(range(1, len(ACTIONS) + 4))
    assert [row.regla_id for row in catalog_rows] == [
        2,
        1,
        4,
        *[None] * (len(ACTIONS) - 1),
        3,
    ]
    assert [row.accion_codigo for row in catalog_rows[4:6]] == [
        "CONFIRMAR_FECHA_PAGO",
        "RECORDATORIO_PREVENTIVO",
    ]
    assert (
        catalog_rows[-2][4:6] == ("Legal", 9) and catalog_rows[-1][2:6] == (None,) * 4
    )
