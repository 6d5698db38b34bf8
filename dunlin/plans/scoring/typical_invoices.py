"""Four representative invoice scenarios for sanity-checking a model."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dunlin.catalogs import (
    DISPUTE_RESULT,
    NO_CONTACT_RESULTS,
    PROMISE_RESULT,
    RESULT_CODES,
)
from dunlin.features.dictionary import build_predictor_dictionary
from dunlin.features.predictors import (
    NUMERIC_PREDICTORS,
    SECTOR_ONE_HOT_EXPRS,
    with_derived_predictors,
)
from dunlin.functions.scores import PROBABILITY_COLUMNS, priority_band
from dunlin.models.classifier import Classifier
from dunlin.models.logistic import fit_logistic
from dunlin.models.registry import get_default_model, get_production_model
from dunlin.models.training import (
    TRAIN,
    select_training_rows,
    labelled_rows,
    compute_baseline_profile,
)
from dunlin.operators.frames import (
    summarise,
    run_concurrently,
    with_sql,
    explode_variants,
)
from dunlin.operators.quantiles import compute_value_counts
from dunlin.sources.store import Store
from dunlin.sources.workspace import passing_pins


class InvoiceScenario(NamedTuple):
    """Invoice attributes and client history. Predictors are derived from these fields to keep them consistent."""

    sector: str
    term_days: int
    days_since_issue: int
    times_usual_amount: float
    earlier_days_late: tuple[int, ...] = ()
    contact_results: tuple[str, ...] = ()
    promises_kept: tuple[bool, ...] = ()


INVOICE_SCENARIOS = {
    "pagador_puntual": InvoiceScenario(
        "salud", 45, 10, 0.9, earlier_days_late=(0, 0, 2, 0, 0, 0, 0)
    ),
    "primer_pedido": InvoiceScenario(
        "tecnologia", 60, 25, 1.0, contact_results=("confirma_pago",)
    ),
    "promesa_tras_vencer": InvoiceScenario(
        "agro",
        45,
        57,
        1.2,
        earlier_days_late=(0, 14, 0, 9, 26),
        contact_results=("no_contesta", "en_proceso_interno", PROMISE_RESULT),
        promises_kept=(True, False),
    ),
    "deudor_ilocalizable": InvoiceScenario(
        "manufactura",
        60,
        135,
        1.7,
        earlier_days_late=(12, 0, 41, 66, 58, 83),
        contact_results=(
            "rechazo_pago",
            "no_contesta",
            "cliente_ausente",
            "no_contesta",
            "numero_invalido",
        ),
        promises_kept=(False, True, False, False),
    ),
}

_DAYS_BETWEEN_CONTACTS = 7
_RECENT_INVOICES = 3


def new_invoice_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the invoice scenarios, each built from the training medians with scenario-specific overrides.

    Publishes their predictors and scores, and a data dictionary of the predictors with their baseline values.
    """
    baseline_profile, model = _load_profile_and_model(spark, data_dir, model_dir)
    overrides = [
        {"escenario": name, **_build_feature_overrides(scenario)}
        for name, scenario in INVOICE_SCENARIOS.items()
    ]
    unset_predictors = [name for name in NUMERIC_PREDICTORS if name not in overrides[0]]
    medians = summarise(
        baseline_profile,
        **{
            name: f"max(mediana_train) FILTER (WHERE variable = '{name}')"
            for name in unset_predictors
        },
    )
    sql_types = {str: "string", int: "int", float: "double"}
    schema = ", ".join(
        f"{name} {sql_types[type(value)]}" for name, value in overrides[0].items()
    )
    scenarios_df = with_sql(
        explode_variants(medians, overrides, schema),
        monto="round(monto * ratio_monto, 2)",
        monto_promedio_hist="monto",
        **SECTOR_ONE_HOT_EXPRS,
    )
    store = Store(spark, output_dir).publish(
        typical_invoices=model.score(with_derived_predictors(scenarios_df)),
        predictor_dictionary=build_predictor_dictionary(spark).join(
            baseline_profile, "variable", "left"
        ),
    )
    return store.read("typical_invoices").select(
        "escenario",
        "sector",
        "monto",
        "dias_hasta_vence",
        "predicted_class",
        *PROBABILITY_COLUMNS,
        "any_late_probability",
        "high_risk_probability",
        "priority_score_0_100",
        priority_band().alias("nivel"),
    )


def _load_profile_and_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> list:
    """Return the baseline profile and the model.

    If the model needs fitting, it reuses the profile's training rows and value counts.
    """
    with passing_pins() as pin_temporarily:
        train_df = select_training_rows(
            labelled_rows(spark, data_dir).filter(TRAIN), pin_temporarily
        )
        counts = pin_temporarily(compute_value_counts(train_df, NUMERIC_PREDICTORS))

        def get_model() -> Classifier:
            if model_dir:
                return get_production_model(spark, data_dir, model_dir)
            return get_default_model(
                spark, data_dir, lambda: fit_logistic(train_df, counts)
            )

        return run_concurrently(
            spark, lambda: compute_baseline_profile(train_df, counts), get_model
        )


def _build_feature_overrides(scenario: InvoiceScenario) -> dict:
    days_late = scenario.earlier_days_late
    contact_results = scenario.contact_results
    promises_kept = scenario.promises_kept
    has_active_promise = contact_results[-1:] == (PROMISE_RESULT,)
    return {
        "sector": scenario.sector,
        "condicion_dias": scenario.term_days,
        "dias_transcurridos_corte": scenario.days_since_issue,
        "dias_hasta_vence": scenario.term_days - scenario.days_since_issue,
        "ratio_monto": scenario.times_usual_amount,
        "num_facturas_prev": len(days_late),
        "mora_promedio_hist": _mean(days_late, 0.0),
        "mora_ultimo_tramo": _mean(days_late[-_RECENT_INVOICES:], 0.0),
        "tasa_cumplimiento": _mean([days == 0 for days in days_late], 1.0),
        "moras_consecutivas": _trailing_streak_length([days > 0 for days in days_late]),
        "num_gestiones_factura": len(contact_results),
        "sin_gestion_previa": int(not contact_results),
        "dias_desde_ultima_gestion": _DAYS_BETWEEN_CONTACTS if contact_results else -1,
        "ultimo_resultado_enc": f"cod_{RESULT_CODES[contact_results[-1]] if contact_results else 'nan'}",
        "num_no_contesta_cons": _trailing_streak_length(
            [result in NO_CONTACT_RESULTS for result in contact_results]
        ),
        "tiene_disputa_activa": int(DISPUTE_RESULT in contact_results),
        "tiene_promesa_activa": int(has_active_promise),
        "promesas_total": len(promises_kept) + has_active_promise,
        "num_promesas_rotas": promises_kept.count(False),
        "tasa_cumpl_promesas": _mean(promises_kept, 1.0),
    }


def _mean(values: list | tuple, default: float) -> float:
    return sum(values) / len(values) if values else default


def _trailing_streak_length(flags: list[bool]) -> int:
    return [*reversed(flags), False].index(False)
