"""Recommended collection actions for each invoice, based on the stored predictions."""

import json
from datetime import date
from operator import eq, ge, le

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.catalogs import CLASS_LABELS
from dunlin.defaults import CUTOFF_DATE, PREVIOUS_CUTOFF_DATE
from dunlin.features.live import (
    get_invoices_at_cutoff,
    compute_live_features,
    with_live_contact_features,
)
from dunlin.features.predictors import select_client_attributes
from dunlin.functions.actions import (
    ACTION_DESCRIPTIONS,
    DEFAULT_STARS,
    OVERDUE_RULES,
    PREVENTIVE_RULES,
    build_action_catalog,
    get_rule_reason,
    with_action,
)
from dunlin.functions.common import translate
from dunlin.functions.cutoff import days_late, is_active, is_issued, is_overdue
from dunlin.functions.scores import (
    PRIORITY_HINTS,
    PROBABILITY_COLUMNS,
    adjust_pre_due_probabilities,
    priority_band,
    with_scores,
)
from dunlin.models.history import (
    IMPORTED,
    read_history,
    get_latest_predictions,
    with_stored_scores,
)
from dunlin.operators.frames import join_lookup, create_small_table, summarise, with_sql
from dunlin.operators.ordered import with_row_number
from dunlin.operators.rule_matching import (
    build_condition_index,
    select_top_priority_rules,
    match_rules,
)
from dunlin.sources.ledger import Ledger
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table, read_tables
from dunlin.sources.workspace import pin

# Columns that conditions in the rule table can reference.
TEXT_FIELDS = ("estado_factura", "sector")
NUMBER_FIELDS = (
    "monto",
    "dias_hasta_vence",
    "dias_mora_observable",
    "tiene_garantia",
    "rating_estrellas",
    "any_late_probability",
    "high_risk_probability",
)
# Condition key suffixes that select a range comparison instead of an equality check.
BOUND_OPERATORS = {"gte": ge, "lte": le}

# Placeholder row appended to the action catalog for invoices that have no action.
UNASSIGNED_ACTION = ("SIN_PUNTUAR", "Sin puntaje o sin cliente conocido", None, None)


def pre_due_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored predictions, lowering risk where the client confirmed or promised payment before the due date.

    Predictions from this library's scoring jobs are adjusted before being stored, so they are not adjusted again.
    """
    predictions = read_history(spark, data_dir)
    invoices, contacts = read_tables(spark, data_dir, "facturas", "gestiones")
    join_keys = ["factura_id", "fecha_corte"]
    features = (
        with_live_contact_features(predictions.select(join_keys).distinct(), contacts)
        .join(invoices.select("factura_id", "fecha_vencimiento"), "factura_id")
        .withColumn("dias_mora_observable", days_late("fecha_corte"))
    )
    return with_scores(
        adjust_pre_due_probabilities(
            predictions.join(features, join_keys), f"origen = '{IMPORTED}'"
        )
    ).select(
        "prediccion_id",
        "factor",
        *PROBABILITY_COLUMNS,
        "predicted_class",
        "priority_score_0_100",
    )


def overdue_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Return the first matching escalation rule for each scored overdue invoice, and publish counts per rule."""
    invoices, clients, contacts, predictions, segments = read_tables(
        spark,
        data_dir,
        "facturas",
        "clientes",
        "gestiones",
        "predicciones_factura",
        "segmentos_cliente",
    )
    overdue = get_invoices_at_cutoff(invoices.filter(is_overdue(cut)), cut).withColumn(
        "dias_mora_observable", days_late("fecha_corte")
    )
    scored = with_stored_scores(
        overdue.join(select_client_attributes(clients), "cliente_id"),
        predictions,
        cut,
        "inner",
    )
    features = with_live_contact_features(
        scored, contacts.filter(F.col("fecha_gestion") <= cut)
    )
    return _publish_rule_counts(
        with_action(features.join(segments, "cliente_id", "left"), OVERDUE_RULES),
        output_dir,
    )


def preventive_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Return the first matching preventive rule for each scored invoice not yet overdue, and publish counts per rule."""
    not_overdue = _load_scored_features(spark, data_dir, cut, ~is_overdue(cut))
    return _publish_rule_counts(with_action(not_overdue, PREVENTIVE_RULES), output_dir)


def collector_worklist(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Return every active, scored invoice with its collector-facing priority, action, channel and reason."""
    actions = with_action(_load_scored_features(spark, data_dir, cut, is_active(cut)))
    return actions.join(
        F.broadcast(build_action_catalog(spark)), "accion_codigo"
    ).select(
        "factura_id",
        "cliente_id",
        "monto",
        translate(F.col("predicted_class"), CLASS_LABELS).alias("etiqueta"),
        "priority_score_0_100",
        priority_band().alias("nivel"),
        priority_band(PRIORITY_HINTS).alias("indicacion"),
        "accion_codigo",
        "accion_nombre",
        "canal",
        "severidad",
        "nombre_regla",
        get_rule_reason().alias("motivo"),
    )


def action_workload(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Return the action catalog with the active invoice count, client count and total amount for each action.

    An extra row covers active invoices that have no action because they lack a score or a known client.
    """
    active_invoices = read_table(spark, data_dir, "facturas").filter(is_active(cut))
    actions = collector_worklist(spark, data_dir, cut).select(
        "factura_id", "accion_codigo"
    )
    assignments = active_invoices.join(actions, "factura_id", "left").fillna(
        {"accion_codigo": UNASSIGNED_ACTION[0]}
    )
    workload = summarise(
        assignments,
        "accion_codigo",
        n_facturas="count(*)",
        n_clientes="count(DISTINCT cliente_id)",
        monto="sum(monto)",
    )
    catalog = build_action_catalog(spark)
    full_catalog = catalog.unionByName(
        create_small_table(spark, [UNASSIGNED_ACTION], catalog.schema)
    )
    return full_catalog.join(workload, "accion_codigo", "left").fillna(
        0, workload.columns[1:]
    )


def action_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action for each invoice and scoring date, with its rule, its reason and whether it changed."""
    actions = _derive_prediction_actions(spark, data_dir, F.lit(True))
    # An invoice has at most one row per day, so window partition size is bounded by the number of days.
    previous_action = F.lag("accion_codigo").over(
        Window.partitionBy("factura_id").orderBy("fecha_corte")
    )
    return actions.withColumns(
        {
            "accion_anterior": previous_action,
            "cambio_accion": previous_action != F.col("accion_codigo"),
        }
    )


def action_changes(
    spark: SparkSession,
    data_dir: str,
    before: date = PREVIOUS_CUTOFF_DATE,
    after: date = CUTOFF_DATE,
) -> DataFrame:
    """Return the invoices scored on both dates whose action changed, with the reason for the new action."""
    actions = _derive_prediction_actions(
        spark, data_dir, F.col("fecha_corte").isin(before, after)
    )
    value_on_date = "max({}) FILTER (WHERE fecha_corte = DATE '{}')".format
    comparison = summarise(
        actions,
        "factura_id",
        accion_antes=value_on_date("accion_codigo", before),
        accion_despues=value_on_date("accion_codigo", after),
        motivo=value_on_date("motivo", after),
    )
    return comparison.filter("accion_antes != accion_despues")


def action_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection actions, ranked by ascending severity and joined to the editable rules that trigger them."""
    actions = build_action_catalog(spark).withColumn(
        "descripcion", translate(F.col("accion_codigo"), ACTION_DESCRIPTIONS)
    )
    action_rules = pin(
        actions.join(
            read_table(spark, data_dir, "reglas_accion_sugerida"),
            "accion_codigo",
            "full",
        )
    )
    sort_keys = [
        F.isnull("severidad"),
        "severidad",
        "accion_codigo",
        -F.col("prioridad_regla").cast("bigint"),
        "regla_id",
    ]
    return with_row_number(action_rules, sort_keys).selectExpr(
        "int(posicion) AS orden",
        "accion_codigo",
        "accion_nombre",
        "descripcion",
        "canal AS canal_recomendado",
        "severidad",
        "regla_id",
        "nombre_regla",
        "prioridad_regla",
        "condiciones_json",
        "activa",
    )


def table_rule_actions(
    spark: SparkSession,
    data_dir: str,
    cut: date = CUTOFF_DATE,
    rules_in_place: int = 500,
) -> DataFrame:
    """Recommend actions from the editable rule table, so that rules can change without changing the job.

    Up to ``rules_in_place`` active rules are inlined as column expressions, so matching needs no join. Larger rule sets
    stay in a DataFrame and are matched through a condition index, with the same result.
    """
    rule_table, invoices, clients, predictions, segments = read_tables(
        spark,
        data_dir,
        "reglas_accion_sugerida",
        "facturas",
        "clientes",
        "predicciones_factura",
        "segmentos_cliente",
    )
    active_invoices = get_invoices_at_cutoff(invoices.filter(is_active(cut)), cut).join(
        select_client_attributes(clients), "cliente_id", "left"
    )
    enriched = with_sql(
        with_stored_scores(active_invoices, predictions, cut).join(
            segments, "cliente_id", "left"
        ),
        dias_hasta_vence="datediff(fecha_vencimiento, fecha_corte)",
        dias_mora_observable="greatest(datediff(fecha_corte, fecha_vencimiento), 0)",
        rating_estrellas=f"coalesce(rating_estrellas, {DEFAULT_STARS})",
    )
    facts = enriched.select("factura_id", *TEXT_FIELDS, *NUMBER_FIELDS)
    rules = rule_table.filter("activa")
    rule_rows = rules.orderBy(F.desc("prioridad_regla"), "regla_id").take(
        rules_in_place + 1
    )
    matched = (
        _match_rules_inline(facts, rule_rows)
        if len(rule_rows) <= rules_in_place
        else _match_rules_by_index(facts, rules)
    )
    return join_lookup(matched, rules, "regla_id").select(
        "factura_id", "regla_id", "nombre_regla", "accion_codigo", "n_coincidencias"
    )


def _match_rules_inline(facts: DataFrame, rules_by_priority: list[Row]) -> DataFrame:
    matched_rule_ids = F.array(
        *(
            F.when(_all_conditions_met(rule.condiciones_json), rule.regla_id)
            for rule in rules_by_priority
        )
    )
    with_matches = facts.withColumn(
        "matches", F.array_compact(matched_rule_ids.cast("array<bigint>"))
    )
    return with_matches.selectExpr(
        "factura_id", "get(matches, 0) AS regla_id", "size(matches) AS n_coincidencias"
    )


def _match_rules_by_index(facts: DataFrame, rule_table: DataFrame) -> DataFrame:
    facts = pin(facts)
    rules = rule_table.selectExpr(
        "regla_id AS rule",
        "condiciones_json AS conditions",
        "prioridad_regla AS priority",
    )
    top_rules = select_top_priority_rules(
        match_rules(facts, "factura_id", build_condition_index(rules, BOUND_OPERATORS)),
        "factura_id",
        rules,
    )
    return facts.join(top_rules, "factura_id", "left").selectExpr(
        "factura_id", "rule AS regla_id", "nvl(matches, 0) AS n_coincidencias"
    )


def _all_conditions_met(conditions_json: str) -> Column:
    """Combine a rule's conditions with AND. An unknown field or a text/number type mismatch evaluates to false."""
    predicate = F.lit(True)
    for key, value in json.loads(conditions_json, parse_int=float).items():
        prefix, _, suffix = key.rpartition("_")
        field, compare = (
            (prefix, BOUND_OPERATORS[suffix])
            if suffix in BOUND_OPERATORS
            else (key, eq)
        )
        allowed_fields = {str: TEXT_FIELDS, float: NUMBER_FIELDS}.get(type(value), ())
        if field not in allowed_fields:
            return F.lit(False)
        predicate &= compare(F.col(field), value)
    return predicate


def _derive_prediction_actions(
    spark: SparkSession, data_dir: str, prediction_filter: Column
) -> DataFrame:
    """Derive the action, rule and reason for the latest predictions matching the filter, each as of its cutoff date."""
    ledger = Ledger.read_rated(spark, data_dir)
    latest_predictions = get_latest_predictions(
        read_table(spark, data_dir, "predicciones_factura").filter(prediction_filter)
    )
    scored = latest_predictions.select(
        "factura_id", "fecha_corte", *PROBABILITY_COLUMNS
    ).join(ledger.invoices, "factura_id")
    features = compute_live_features(
        pin(scored.filter(is_issued(F.col("fecha_corte")))), ledger
    )
    return with_action(with_scores(features)).select(
        "factura_id",
        "fecha_corte",
        "accion_codigo",
        "nombre_regla",
        get_rule_reason().alias("motivo"),
    )


def _load_scored_features(
    spark: SparkSession, data_dir: str, cut: date, invoice_filter: Column
) -> DataFrame:
    ledger = Ledger.read_rated(spark, data_dir)
    features = compute_live_features(
        get_invoices_at_cutoff(ledger.invoices.filter(invoice_filter), cut), ledger, cut
    )
    return with_stored_scores(
        features, read_table(spark, data_dir, "predicciones_factura"), cut, "inner"
    )


def _publish_rule_counts(actions: DataFrame, output_dir: str | None) -> DataFrame:
    assignments = pin(
        actions.select("factura_id", "regla", "nombre_regla", "accion_codigo")
    )
    rule_counts = summarise(
        assignments, "accion_codigo", "regla", "nombre_regla", n_facturas="count(*)"
    )
    Store(actions.sparkSession, output_dir).publish(action_mix=rule_counts)
    return assignments.drop("nombre_regla")
