"""The default escalation matrix for new installations. Jobs read it from a table that its owners can edit."""

import json

from pyspark.sql import DataFrame, SparkSession

from dunlin.functions.actions import RULE_REASONS
from dunlin.operators.frames import create_small_table
from dunlin.sources.schemas import SCHEMAS, to_ddl

MATRIX_SCHEMA = SCHEMAS["reglas_accion_sugerida"] | {"motivo": "string"}

_LATE = "dias_mora_observable_gte"
_DUE_IN = "dias_hasta_vence_lte"
_ANY_LATE = "any_late_probability_gte"
_HIGH_RISK = "high_risk_probability_gte"
_SCORE = "priority_score_0_100_gte"
_STARS = "rating_estrellas_lte"
_REACHED_UNDER = "tasa_contacto_cliente_lt"
_KEPT_UNDER = "tasa_cumpl_promesas_lt"

# Business rules in descending priority order: priority, name, action and conditions (all of which must match).
_RULES = (
    (100, "factura_pagada", "SIN_ACCION", {"pagada": 1, "retirada": 0}),
    (99, "factura_cerrada", "SIN_ACCION", {"retirada": 1}),
    (95, "disputa_activa", "REVISAR_DISPUTA", {"tiene_disputa_activa": 1}),
    (
        92,
        "compromiso_roto_mal_pagador",
        "ESCALAMIENTO_LEGAL",
        {"promesa_vencida": 1, _STARS: 2},
    ),
    (90, "compromiso_roto", "ESCALAR_PROMESA_VENCIDA", {"promesa_vencida": 1}),
    (
        88,
        "mora_60_alto_riesgo_rating_bajo",
        "ESCALAMIENTO_LEGAL",
        {_LATE: 60, _HIGH_RISK: 0.7, _STARS: 2},
    ),
    (
        86,
        "mora_60_con_garantia",
        "FORMALIZAR_GARANTIA",
        {_LATE: 60, "tiene_garantia": 1},
    ),
    (84, "mora_60", "CARTA_FORMAL", {_LATE: 60}),
    (82, "mes_vencida_con_riesgo", "VISITA_CLIENTE", {_LATE: 31, _HIGH_RISK: 0.6}),
    (
        80,
        "mes_vencida_en_silencio",
        "VISITA_CLIENTE",
        {_LATE: 31, "num_no_contesta_cons_gte": 2},
    ),
    (78, "mes_vencida", "LLAMADA_URGENTE", {_LATE: 31}),
    (76, "quincena_vencida_mal_pagador", "LLAMADA_URGENTE", {_LATE: 15, _STARS: 2}),
    (
        74,
        "quincena_vencida_con_riesgo",
        "SOLICITAR_PROMESA",
        {_LATE: 15, _HIGH_RISK: 0.5},
    ),
    (
        72,
        "semana_vencida_desatendida",
        "LLAMADA_SEGUIMIENTO",
        {_LATE: 8, "sin_gestion_previa": 1},
    ),
    (70, "mora_8", "LLAMADA_SEGUIMIENTO", {_LATE: 8}),
    (
        68,
        "recien_vencida_con_riesgo",
        "LLAMADA_SEGUIMIENTO",
        {_LATE: 1, _ANY_LATE: 0.7},
    ),
    (66, "mora_inicial", "RECORDATORIO_PREVENTIVO", {_LATE: 1}),
    (64, "compromiso_inminente", "SEGUIMIENTO_PROMESA", {"dias_hasta_promesa_lte": 2}),
    (62, "promesa_activa", "SEGUIMIENTO_PROMESA", {"tiene_promesa_activa": 1}),
    (60, "vence_3_riesgo", "CONFIRMAR_FECHA_PAGO", {_DUE_IN: 3, _ANY_LATE: 0.6}),
    (
        58,
        "vence_7_riesgo_rating",
        "RECORDATORIO_PREVENTIVO",
        {_DUE_IN: 7, _ANY_LATE: 0.5, _STARS: 3},
    ),
    (
        56,
        "vence_7_pred_no_plazo",
        "RECORDATORIO_PREVENTIVO",
        {_DUE_IN: 7, "predicted_class_ne": "on_time"},
    ),
    (
        54,
        "importe_grande_por_vencer",
        "CONFIRMAR_FECHA_PAGO",
        {_DUE_IN: 7, "monto_alto": 1},
    ),
    (52, "vence_14_high_risk", "LLAMADA_SEGUIMIENTO", {_DUE_IN: 14, _HIGH_RISK: 0.5}),
    (
        50,
        "quincena_por_vencer_con_riesgo",
        "RECORDATORIO_PREVENTIVO",
        {_DUE_IN: 14, _ANY_LATE: 0.6},
    ),
    (
        48,
        "cliente_nuevo_riesgo",
        "CONFIRMAR_FECHA_PAGO",
        {"cliente_nuevo": 1, _ANY_LATE: 0.5},
    ),
    (
        46,
        "sin_gestion_score_alto",
        "RECORDATORIO_PREVENTIVO",
        {"sin_gestion_previa": 1, _SCORE: 60},
    ),
    (
        44,
        "tres_intentos_fallidos",
        "REVISAR_DATOS_CONTACTO",
        {"num_no_contesta_cons_gte": 3},
    ),
    (
        42,
        "contactabilidad_baja",
        "REVISAR_DATOS_CONTACTO",
        {_REACHED_UNDER: 0.3, "num_gestiones_factura_gte": 2},
    ),
    (
        40,
        "promesas_rotas_riesgo",
        "LLAMADA_URGENTE",
        {"num_promesas_rotas_gte": 2, _ANY_LATE: 0.5},
    ),
    (
        38,
        "palabra_poco_fiable",
        "SOLICITAR_PROMESA",
        {_LATE: 1, _KEPT_UNDER: 0.4, "tiene_promesa_activa": 0},
    ),
    (
        36,
        "monto_alto_score",
        "REVISION_MANUAL_ALTO_MONTO",
        {_SCORE: 70, "monto_alto": 1},
    ),
    (34, "score_80", "LLAMADA_URGENTE", {_SCORE: 80}),
    (32, "score_60", "LLAMADA_SEGUIMIENTO", {_SCORE: 60}),
    (30, "score_40", "RECORDATORIO_PREVENTIVO", {_SCORE: 40}),
    (
        20,
        "plazo_holgado",
        "RECORDATORIO_SUAVE",
        {"dias_hasta_vence_gt": 14, "any_late_probability_lt": 0.4},
    ),
    (10, "default", "SIN_ACCION", {}),
)

# Add collector-facing explanations for the rules that are not in the static rule lists.
_REASONS = RULE_REASONS | {
    "compromiso_roto_mal_pagador": "Un cliente mal calificado dejo pasar la fecha que habia prometido.",
    "compromiso_roto": "La fecha prometida ya paso y el pago no llego.",
    "mes_vencida_con_riesgo": "Pasa de un mes vencida y lo probable es que tarde bastante mas.",
    "mes_vencida_en_silencio": "Pasa de un mes vencida y los ultimos intentos quedaron sin respuesta.",
    "mes_vencida": "Pasa de un mes vencida.",
    "quincena_vencida_mal_pagador": "Lleva al menos quince dias vencida y el cliente suele pagar mal.",
    "quincena_vencida_con_riesgo": "Lleva al menos quince dias vencida y hace falta una fecha firme.",
    "semana_vencida_desatendida": "Vencio hace mas de una semana sin que nadie la gestionara.",
    "recien_vencida_con_riesgo": "Ya vencio, y el modelo daba el atraso por muy probable.",
    "compromiso_inminente": "Faltan dos dias o menos para la fecha prometida.",
    "importe_grande_por_vencer": "Es un importe grande y le queda una semana o menos.",
    "quincena_por_vencer_con_riesgo": "Le quedan dos semanas o menos y es bastante probable que se atrase.",
    "tres_intentos_fallidos": "Los tres ultimos intentos no llegaron al cliente.",
    "palabra_poco_fiable": "Esta vencida, no hay compromiso en curso y el cliente cumple pocos.",
    "plazo_holgado": "Le queda plazo de sobra y el atraso es poco probable.",
}


def build_default_matrix(spark: SparkSession) -> DataFrame:
    """Return the 37 default rules in the schema of the editable rule table, plus a ``motivo`` column."""
    rows = (
        (rule_id, action, name, priority, json.dumps(conditions), True, _REASONS[name])
        for rule_id, (priority, name, action, conditions) in enumerate(_RULES, 1)
    )
    return create_small_table(spark, rows, to_ddl(MATRIX_SCHEMA))
