"""What-if scoring of manually entered invoices (forms) that do not come from the ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import (
    DISPUTE_RESULT,
    NO_CONTACT_RESULTS,
    PROMISE_RESULT,
    RESULT_CODES,
)
from dunlin.defaults import CUTOFF_DATE, PREVIOUS_CUTOFF_DATE
from dunlin.features.forms import DUE_DATE_EXPR, validate_form, with_form_predictors
from dunlin.functions.common import to_sql_list
from dunlin.functions.scores import priority_sort_key
from dunlin.models.classifier import Classifier
from dunlin.models.registry import get_production_model
from dunlin.operators.frames import (
    repartition_across_cores,
    summarise,
    with_sql,
    explode_variants,
)
from dunlin.operators.ordered import with_row_number
from dunlin.sources.tables import read_table
from dunlin.sources.workspace import pin

CLOSED_FORM_STATES = ("pagada", "anulada", "cancelada")

# Values to sweep for each field. Cutoff date values are offsets in days from the due date.
SWEEPS = {
    "tasa_cumplimiento": (1, 0.8, 0.6, 0.4, 0.2, 0),
    "num_promesas_rotas": (0, 1, 2, 3, 4, 5, 6),
    "fecha_corte": (-46, -21, 0, 15, 45, 91),
}

# Column updates that simulate a contact on the cutoff date, given its result ``evento`` and result ``code``.
_CONTACT_UPDATES = {
    "num_gestiones_factura": "coalesce(num_gestiones_factura, 0) + 1",
    "fecha_ultima_gestion": "fecha_corte",
    "ultimo_resultado_enc": "concat('cod_', code)",
    "num_no_contesta_cons": f"if(evento IN {to_sql_list(NO_CONTACT_RESULTS)}, coalesce(num_no_contesta_cons, 0) + 1, 0)",
    "tiene_disputa_activa": f"if(evento = '{DISPUTE_RESULT}', 1, tiene_disputa_activa)",
    "tiene_promesa_activa": f"if(evento = '{PROMISE_RESULT}', 1, tiene_promesa_activa)",
}
_NO_EVENT = "ninguno"


def form_portfolio_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff_date: date = CUTOFF_DATE,
) -> DataFrame:
    """Score and rank all forms at the cutoff date. Closed forms score 0; incomplete forms rank last with a null score."""
    forms = read_table(spark, data_dir, "formularios").withColumn(
        "fecha_corte", F.lit(cutoff_date)
    )
    scored = pin(
        score_forms(forms, get_production_model(spark, data_dir, model_dir)).drop(
            "fecha_corte"
        )
    )
    sort_keys = [
        F.col("priority_score_0_100").isNull(),
        priority_sort_key(),
        "formulario_id",
    ]
    return with_row_number(scored, sort_keys).drop("posicion_total")


def form_portfolio_changes(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    before: date = PREVIOUS_CUTOFF_DATE,
    after: date = CUTOFF_DATE,
) -> DataFrame:
    """Compare each open form's class and score at two cutoff dates, holding all other inputs constant."""
    forms = read_table(spark, data_dir, "formularios").withColumn(
        "fecha_corte", F.explode(F.lit([before, after]))
    )
    scored = score_forms(
        forms, get_production_model(spark, data_dir, model_dir)
    ).filter("motivo = 'prediccion activa'")
    comparison = summarise(
        scored,
        "formulario_id",
        **{
            f"{prefix}_{suffix}": f"max({column}) FILTER (WHERE fecha_corte = DATE '{cutoff_date}')"
            for prefix, column in (
                ("clase", "predicted_class"),
                ("score", "priority_score_0_100"),
            )
            for suffix, cutoff_date in (("antes", before), ("despues", after))
        },
    )
    return with_sql(comparison, score_delta="round(score_despues - score_antes, 2)")


def form_event_effects(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff_date: date = CUTOFF_DATE,
) -> DataFrame:
    """Simulate one additional event on the cutoff date and return the change in each open form's class and score.

    The simulated events are one contact per possible result, plus ``pago`` (payment in full).
    """
    contact_events = (
        {"evento": result, "code": code} for result, code in RESULT_CODES.items()
    )
    events = [{"evento": _NO_EVENT}, {"evento": "pago"}, *contact_events]
    forms = repartition_across_cores(
        read_table(spark, data_dir, "formularios")
    ).withColumn("fecha_corte", F.lit(cutoff_date))
    contact_exprs = {
        name: f"if(code IS NULL, {name}, {expr})"
        for name, expr in _CONTACT_UPDATES.items()
    }
    variants = with_sql(
        explode_variants(forms, events, "evento string, code int"),
        saldo_pendiente="if(evento = 'pago', 0, saldo_pendiente)",
        **contact_exprs,
    )
    scored = score_forms(
        variants, get_production_model(spark, data_dir, model_dir), keep=["evento"]
    )
    baseline_expr = f"max(if(evento = '{_NO_EVENT}', {{}}, NULL)) OVER (PARTITION BY formulario_id)".format
    comparison = with_sql(
        scored,
        was=baseline_expr("motivo"),
        clase_antes=baseline_expr("predicted_class"),
        score_antes=baseline_expr("priority_score_0_100"),
    )
    return comparison.filter(
        f"was = 'prediccion activa' AND evento != '{_NO_EVENT}'"
    ).selectExpr(
        "formulario_id",
        "evento",
        "clase_antes",
        "predicted_class AS clase_despues",
        "score_antes",
        "priority_score_0_100 AS score_despues",
        "round(priority_score_0_100 - score_antes, 2) AS score_delta",
    )


def what_if_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the sensitivity of the priority score by varying one field of each valid form at a time."""
    steps = (
        {"campo": field, "paso": step, "valor": value}
        for field, values in SWEEPS.items()
        for step, value in enumerate(values, 1)
    )
    valid_forms = repartition_across_cores(
        read_table(spark, data_dir, "formularios")
    ).filter(validate_form() == "ok")
    variants = with_sql(
        explode_variants(valid_forms, steps, "campo string, paso int, valor double"),
        tasa_cumplimiento="if(campo = 'tasa_cumplimiento', valor, tasa_cumplimiento)",
        num_promesas_rotas="if(campo = 'num_promesas_rotas', int(valor), num_promesas_rotas)",
        fecha_corte=f"if(campo = 'fecha_corte', date_add({DUE_DATE_EXPR}, int(valor)), fecha_corte)",
    )
    scored = get_production_model(spark, data_dir, model_dir).score(
        with_form_predictors(variants)
    )
    return scored.select(
        "formulario_id",
        "campo",
        "paso",
        "valor",
        "dias_hasta_vence",
        "ratio_promesas_rotas",
        "predicted_class",
        "priority_score_0_100",
    )


def score_forms(
    forms: DataFrame, model: Classifier, keep: Sequence[str] = ()
) -> DataFrame:
    """Score each form as of its ``fecha_corte``. ``motivo`` indicates whether it is active, closed or incomplete."""
    forms_with_balance = with_sql(forms, balance="coalesce(saldo_pendiente, monto, 0)")
    scored = with_sql(
        model.score(with_form_predictors(forms_with_balance)),
        closed=f"estado_factura IN {to_sql_list(CLOSED_FORM_STATES)} OR balance <= 0",
    )
    closed_defaults = {
        "predicted_class": "'no_aplica'",
        **dict.fromkeys(
            ("any_late_probability", "high_risk_probability", "priority_score_0_100"),
            "0",
        ),
    }
    return scored.selectExpr(
        "formulario_id",
        "fecha_corte",
        *keep,
        "if(closed, 'fuera de cola activa', if(outcome = 'ok', 'prediccion activa', outcome)) AS motivo",
        *(
            f"if(closed, {value}, if(outcome = 'ok', {name}, NULL)) AS {name}"
            for name, value in closed_defaults.items()
        ),
    )
