"""Collection actions and the ordered rules that select one for each scored invoice."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.common import translate
from dunlin.functions.cutoff import is_paid, is_withdrawn
from dunlin.operators.frames import create_small_table

# The action catalog: code, name, recommended channel and severity.
ACTIONS = (
    ("SIN_ACCION", "Dejar en observacion", "Sistema", 0),
    ("RECORDATORIO_SUAVE", "Mensaje de cortesia", "WhatsApp o email", 1),
    ("RECORDATORIO_PREVENTIVO", "Aviso de vencimiento", "WhatsApp", 2),
    ("CONFIRMAR_FECHA_PAGO", "Preguntar el dia del pago", "WhatsApp o llamada", 2),
    ("LLAMADA_SEGUIMIENTO", "Telefonear para saber como va", "Llamada", 3),
    ("LLAMADA_URGENTE", "Telefonear hoy mismo", "Llamada", 4),
    ("SOLICITAR_PROMESA", "Conseguir un compromiso con fecha", "Llamada o WhatsApp", 4),
    ("SEGUIMIENTO_PROMESA", "Vigilar el compromiso en curso", "WhatsApp o llamada", 3),
    ("ESCALAR_PROMESA_VENCIDA", "Elevar el compromiso roto", "Llamada", 5),
    ("REVISAR_DISPUTA", "Aclarar el reclamo", "Interno", 5),
    ("VISITA_CLIENTE", "Acudir en persona", "Visita", 6),
    ("CARTA_FORMAL", "Requerir por escrito", "Carta o email formal", 7),
    ("FORMALIZAR_GARANTIA", "Asegurar el respaldo de la deuda", "Interno/legal", 8),
    ("ESCALAMIENTO_LEGAL", "Pasar el caso a los abogados", "Legal", 9),
    ("REVISAR_DATOS_CONTACTO", "Buscar otro telefono o correo", "Interno", 4),
    ("REVISION_MANUAL_ALTO_MONTO", "Consultar a un supervisor", "Interno", 6),
)

# Instructions for the collector, by action code.
ACTION_DESCRIPTIONS = {
    "SIN_ACCION": "No contactar al cliente; la factura se vuelve a evaluar en la siguiente puntuacion.",
    "RECORDATORIO_SUAVE": "Escribir un mensaje cordial que mencione la factura, sin pedir respuesta.",
    "RECORDATORIO_PREVENTIVO": "Escribir al cliente con el monto, el vencimiento y la forma de pagar.",
    "CONFIRMAR_FECHA_PAGO": "Preguntar que dia saldra el pago y anotar la respuesta.",
    "LLAMADA_SEGUIMIENTO": "Llamar para saber en que punto esta el pago y que lo frena.",
    "LLAMADA_URGENTE": "Llamar hoy a quien aprueba los pagos y acordar una fecha.",
    "SOLICITAR_PROMESA": "Obtener un compromiso con fecha y registrarlo como promesa.",
    "SEGUIMIENTO_PROMESA": "Recordar el compromiso poco antes de su fecha, sin pedir otro.",
    "ESCALAR_PROMESA_VENCIDA": "Llevar el compromiso incumplido a un responsable de mayor rango.",
    "REVISAR_DISPUTA": "Aclarar el reclamo con facturacion; no cobrar hasta que se resuelva.",
    "VISITA_CLIENTE": "Ir al domicilio del cliente para tratar la deuda en persona.",
    "CARTA_FORMAL": "Requerir el pago por escrito, con plazo y constancia de entrega.",
    "FORMALIZAR_GARANTIA": "Comprobar que la garantia esta vigente y preparar su ejecucion.",
    "ESCALAMIENTO_LEGAL": "Entregar el expediente completo al area legal.",
    "REVISAR_DATOS_CONTACTO": "Buscar un telefono o un correo que funcione antes de insistir.",
    "REVISION_MANUAL_ALTO_MONTO": "Pedir a un supervisor que decida como tratar una exposicion grande.",
}

# Default star rating for unrated clients, and the SQL predicate for high-amount invoices.
DEFAULT_STARS = 3
IS_HIGH_AMOUNT = "(ratio_monto >= 1.5 OR monto >= 20000)"


class Rule(NamedTuple):
    """A named SQL condition and its action. The condition may use predictors and ``with_action`` helper columns."""

    name: str
    condition: str
    action: str


# Rule names and thresholds are defined by the business. Within each list, the first matching rule applies.
_COMMON_RULES = (
    Rule("factura_cerrada", "is_withdrawn", "SIN_ACCION"),
    Rule("factura_pagada", "is_paid", "SIN_ACCION"),
    Rule("disputa_activa", "tiene_disputa_activa = 1", "REVISAR_DISPUTA"),
)

OVERDUE_RULES = (
    *_COMMON_RULES,
    Rule(
        "mora_60_alto_riesgo_rating_bajo",
        "late >= 60 AND high_risk >= 0.7 AND stars <= 2",
        "ESCALAMIENTO_LEGAL",
    ),
    Rule(
        "mora_60_con_garantia",
        "late >= 60 AND tiene_garantia = 1",
        "FORMALIZAR_GARANTIA",
    ),
    Rule("mora_60", "late >= 60", "CARTA_FORMAL"),
    Rule(
        "mora_31_riesgo_o_no_contacto",
        "late >= 31 AND (high_risk >= 0.6 OR num_no_contesta_cons >= 2)",
        "VISITA_CLIENTE",
    ),
    Rule(
        "mora_15_riesgo",
        "late >= 15 AND (stars <= 2 OR high_risk >= 0.5)",
        "LLAMADA_URGENTE",
    ),
    Rule("mora_8", "late >= 8", "LLAMADA_SEGUIMIENTO"),
    Rule("mora_inicial", "true", "RECORDATORIO_PREVENTIVO"),
)

PREVENTIVE_RULES = (
    *_COMMON_RULES,
    Rule("promesa_activa", "tiene_promesa_activa = 1", "SEGUIMIENTO_PROMESA"),
    Rule("vence_3_riesgo", "due_in <= 3 AND any_late >= 0.6", "CONFIRMAR_FECHA_PAGO"),
    Rule(
        "vence_7_riesgo_rating",
        "due_in <= 7 AND any_late >= 0.5 AND stars <= 3",
        "RECORDATORIO_PREVENTIVO",
    ),
    Rule(
        "vence_7_pred_no_plazo",
        "due_in <= 7 AND predicted_class != 'on_time'",
        "RECORDATORIO_PREVENTIVO",
    ),
    Rule(
        "vence_14_high_risk", "due_in <= 14 AND high_risk >= 0.5", "LLAMADA_SEGUIMIENTO"
    ),
    Rule(
        "cliente_nuevo_riesgo",
        "cliente_nuevo = 1 AND any_late >= 0.5",
        "CONFIRMAR_FECHA_PAGO",
    ),
    Rule(
        "sin_gestion_score_alto",
        "sin_gestion_previa = 1 AND score >= 60",
        "RECORDATORIO_PREVENTIVO",
    ),
    Rule(
        "contactabilidad_baja",
        "num_no_contesta_cons >= 3 OR (tasa_contacto_cliente < 0.3 AND num_gestiones_factura >= 2)",
        "REVISAR_DATOS_CONTACTO",
    ),
    Rule(
        "promesas_rotas_riesgo",
        "num_promesas_rotas >= 2 AND any_late >= 0.5",
        "LLAMADA_URGENTE",
    ),
    Rule(
        "monto_alto_score",
        f"score >= 70 AND {IS_HIGH_AMOUNT}",
        "REVISION_MANUAL_ALTO_MONTO",
    ),
    Rule("score_80", "score >= 80", "LLAMADA_URGENTE"),
    Rule("score_60", "score >= 60", "LLAMADA_SEGUIMIENTO"),
    Rule("score_40", "score >= 40", "RECORDATORIO_PREVENTIVO"),
    Rule("default", "true", "SIN_ACCION"),
)

# Collector-facing explanation for each rule.
RULE_REASONS = {
    "factura_cerrada": "La factura fue anulada o castigada y ya no se cobra.",
    "factura_pagada": "El pago ya estaba registrado en esa fecha.",
    "disputa_activa": "El cliente ha objetado el monto.",
    "mora_60_alto_riesgo_rating_bajo": "Lleva dos meses o mas vencida, el riesgo es muy alto y el cliente paga mal.",
    "mora_60_con_garantia": "Lleva dos meses o mas vencida y hay una garantia que la respalda.",
    "mora_60": "Lleva dos meses o mas vencida y ninguna garantia la respalda.",
    "mora_31_riesgo_o_no_contacto": "Pasa de un mes vencida, y el riesgo es alto o el cliente dejo de responder.",
    "mora_15_riesgo": "Lleva al menos quince dias vencida, con un cliente mal calificado o un riesgo elevado.",
    "mora_8": "Vencio hace mas de una semana.",
    "mora_inicial": "Vencio hace pocos dias.",
    "promesa_activa": "El cliente prometio pagar y su fecha aun no llega.",
    "vence_3_riesgo": "Vence en tres dias o menos y es bastante probable que se atrase.",
    "vence_7_riesgo_rating": "Vence en una semana o menos, puede atrasarse y el cliente no pasa de tres estrellas.",
    "vence_7_pred_no_plazo": "Vence en una semana o menos y el modelo espera un atraso.",
    "vence_14_high_risk": "Vence en dos semanas o menos y podria atrasarse mas de un mes.",
    "cliente_nuevo_riesgo": "El cliente no tiene pagos anteriores y el atraso es probable.",
    "sin_gestion_score_alto": "Su prioridad es alta y nadie la ha gestionado todavia.",
    "contactabilidad_baja": "Los intentos de contacto no estan llegando al cliente.",
    "promesas_rotas_riesgo": "El cliente rompio varias promesas y el atraso es probable.",
    "monto_alto_score": "Hay mucho dinero en juego y la prioridad es alta.",
    "score_80": "Su puntaje esta en la banda critica.",
    "score_60": "Su puntaje esta en la banda alta.",
    "score_40": "Su puntaje esta en la banda media.",
    "default": "Nada indica que vaya a atrasarse.",
}


def get_rule_reason() -> Column:
    """Return the explanation for the rule named in ``nombre_regla``."""
    return translate(F.col("nombre_regla"), RULE_REASONS)


def match_first_rule(rules: tuple[Rule, ...]) -> Column:
    """Return the number, name and action of the first matching rule. Both closed-invoice rules are numbered 1."""
    rule_structs = ", ".join(
        f"named_struct('regla', {max(number, 1)}, 'nombre_regla', '{rule.name}', 'accion_codigo', '{rule.action}')"
        for number, rule in enumerate(rules)
    )
    when_clauses = " ".join(
        f"WHEN {rule.condition} THEN {index}" for index, rule in enumerate(rules)
    )
    return F.expr(f"array({rule_structs})[CASE {when_clauses} END]")


def with_action(
    scored_invoices: DataFrame, rules: tuple[Rule, ...] | None = None
) -> DataFrame:
    """Add ``regla``, ``nombre_regla`` and ``accion_codigo`` to invoices scored at ``fecha_corte``.

    If ``rules`` is omitted, overdue invoices use ``OVERDUE_RULES`` and all others use ``PREVENTIVE_RULES``.
    """
    helper_columns = {
        "is_withdrawn": is_withdrawn(),
        "is_paid": is_paid(F.col("fecha_corte")),
        "late": F.col("dias_mora_observable"),
        "due_in": F.datediff("fecha_vencimiento", "fecha_corte"),
        "any_late": F.col("any_late_probability"),
        "high_risk": F.col("high_risk_probability"),
        "score": F.col("priority_score_0_100"),
        "stars": F.coalesce("rating_estrellas", F.lit(DEFAULT_STARS)),
    }
    if rules is None:
        rule = F.when(F.col("late") > 0, match_first_rule(OVERDUE_RULES)).otherwise(
            match_first_rule(PREVENTIVE_RULES)
        )
    else:
        rule = match_first_rule(rules)
    return (
        scored_invoices.withColumns(helper_columns)
        .withColumn("rule", rule)
        .selectExpr(*scored_invoices.columns, "rule.*")
    )


def build_action_catalog(spark: SparkSession) -> DataFrame:
    """Return the action catalog as a DataFrame."""
    return create_small_table(
        spark,
        ACTIONS,
        "accion_codigo string, accion_nombre string, canal string, severidad int",
    )
