"""Action recommendations from the full escalation matrix, evaluating every rule against every invoice."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import CUTOFF_DATE
from dunlin.errors import DataQualityError
from dunlin.features.live import get_invoices_at_cutoff, compute_live_features
from dunlin.features.predictors import PREDICTORS, SECTOR_FLAGS
from dunlin.functions.actions import DEFAULT_STARS, IS_HIGH_AMOUNT, build_action_catalog
from dunlin.functions.cutoff import is_paid, is_withdrawn
from dunlin.functions.escalation_matrix import MATRIX_SCHEMA, build_default_matrix
from dunlin.models.history import read_history, with_stored_scores
from dunlin.operators.frames import join_lookup, summarise, with_sql
from dunlin.operators.rule_matching import (
    build_condition_index,
    select_top_priority_rules,
    match_rules,
)
from dunlin.plans.operations.queues import with_expired_promise
from dunlin.sources.ledger import Ledger
from dunlin.sources.store import Store
from dunlin.sources.tables import read_file
from dunlin.sources.workspace import pin

MATRIX_TABLE = "escalation_matrix"

# Columns that the matrix's rule conditions can reference.
RULE_FIELDS = (
    *(name for name in PREDICTORS if name not in SECTOR_FLAGS),
    "cliente_id",
    "sector",
    "rating_estrellas",
    "estado_factura",
    "pagada",
    "retirada",
    "monto_alto",
    "promesa_vencida",
    "dias_hasta_promesa",
    "predicted_class",
    "any_late_probability",
    "high_risk_probability",
    "priority_score_0_100",
)


def escalation_matrix_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: date = CUTOFF_DATE,
    rule_table: str | None = None,
) -> DataFrame:
    """Recommend each scored invoice's action from the editable escalation matrix, which also covers expired promises.

    The matrix is read from the Parquet, CSV or JSON table at ``rule_table``, falling back to the one at the output
    location and then to the 37 default rules. The matching active rule with the highest priority is selected, with ties
    broken by lowest id. Invoices that match no rule get no action. Publishes the matrix, each recommendation with its
    reason and the values that triggered it, and invoice counts per action and rule.
    """
    store = Store(spark, output_dir)
    with store.release() as release:
        release.replace(**{MATRIX_TABLE: _load_escalation_matrix(store, rule_table)})
        matrix = release.read(MATRIX_TABLE).filter("activa")
        if (
            invalid_rule := matrix.groupBy("regla_id")
            .count()
            .filter("count > 1 OR regla_id IS NULL")
            .first()
        ):
            raise DataQualityError(
                f"Every rule needs a regla_id of its own, which {invalid_rule.regla_id} is not"
            )
        facts = _load_rule_facts(spark, data_dir, cut)
        rules = matrix.selectExpr(
            "regla_id AS rule",
            "condiciones_json AS conditions",
            "prioridad_regla AS priority",
        )
        top_rules = select_top_priority_rules(
            match_rules(facts, "factura_id", build_condition_index(rules)),
            "factura_id",
            rules,
        )
        invoices = facts.join(
            top_rules.withColumnRenamed("rule", "regla_id"), "factura_id", "left"
        )
        actions = F.broadcast(build_action_catalog(spark))
        enriched = join_lookup(invoices, matrix, "regla_id").join(
            actions, "accion_codigo", "left"
        )
        release.replace(
            matrix_recommendations=enriched.selectExpr(
                "factura_id",
                "prioridad_regla AS prioridad",
                "accion_codigo",
                "canal AS canal_recomendado",
                "severidad",
                "promesa_vencida",
                "nvl(matches, 0) AS n_coincidencias",
                "regla_id",
                "nombre_regla",
                "motivo",
                "evidence AS variables",
            )
        )
        recommendations = release.read("matrix_recommendations")
        rule_counts = summarise(
            recommendations,
            "accion_codigo",
            "regla_id",
            "nombre_regla",
            "prioridad",
            n_facturas="count(*)",
        )
        release.replace(matrix_action_mix=rule_counts)
    return recommendations.drop("regla_id", "nombre_regla", "motivo", "variables")


def _load_escalation_matrix(store: Store, matrix_path: str | None) -> DataFrame:
    if matrix_path:
        return read_file(
            store.spark, matrix_path, MATRIX_SCHEMA, defaults={"motivo": "nombre_regla"}
        )
    return (
        store.read(MATRIX_TABLE)
        if MATRIX_TABLE in store
        else build_default_matrix(store.spark).coalesce(1)
    )


def _load_rule_facts(spark: SparkSession, data_dir: str, cut: date) -> DataFrame:
    """Load and materialize ``RULE_FIELDS`` for every invoice with a known client and a stored score for the cutoff."""
    ledger = Ledger.read_rated(spark, data_dir)
    features = compute_live_features(
        get_invoices_at_cutoff(ledger.invoices, cut), ledger, cut
    )
    scored = with_stored_scores(features, read_history(spark, data_dir), cut, "inner")
    active_promises = ledger.promises.filter(
        f"estado_promesa = 'activa' AND NOT se_cumplio AND fecha_promesa <= '{cut}' AND fecha_compromiso > '{cut}'"
    )
    days_left_sql = f"datediff(min(fecha_compromiso), '{cut}')"
    next_promises = summarise(
        active_promises, "factura_id", "cliente_id", dias_hasta_promesa=days_left_sql
    )
    with_promises = with_expired_promise(scored, ledger.promises, cut).join(
        next_promises, ["factura_id", "cliente_id"], "left"
    )
    facts = with_sql(
        with_promises.withColumns({"pagada": is_paid(cut), "retirada": is_withdrawn()}),
        rating_estrellas=f"nvl(rating_estrellas, {DEFAULT_STARS})",
        monto_alto=IS_HIGH_AMOUNT,
        promesa_vencida="promise_expired IS TRUE",
    )
    return pin(facts.select("factura_id", *RULE_FIELDS))
