"""Evaluate stored predictions against each invoice's actual payment class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import CLASS_LABELS, CLASSES, HIGH_RISK_CLASSES, ON_TIME, SECTORS
from dunlin.features.contact_state import with_contact_state
from dunlin.features.predictors import select_client_attributes
from dunlin.functions.common import to_sql_list, translate
from dunlin.functions.scores import PROBABILITY_COLUMNS, priority_sort_key
from dunlin.models.history import get_labelled_predictions
from dunlin.operators.classification import (
    FAIRNESS_ATTRIBUTES,
    HEADLINE_METRICS,
    PREDICTION_COLUMN_CLASSES,
    confusion_counts,
    group_fairness,
    per_class_report,
    summary_metrics,
    weighted_auc,
    max_fairness_gaps,
    with_averages,
)
from dunlin.operators.frames import explode_labels, summarise, with_sql
from dunlin.operators.ordered import last_per_group, top_per_group, with_row_number
from dunlin.sources.store import Store
from dunlin.sources.tables import read_tables
from dunlin.sources.workspace import pin

CAPTURE_PERCENTS = (10, 20, 30)

_PAID_LATE = f"actual_class != '{ON_TIME}'"
_HIGH_RISK_SQL = to_sql_list(HIGH_RISK_CLASSES)


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-averaged metrics and exact weighted AUC for each model version."""
    labelled = pin(
        _load_evaluated_predictions(spark, data_dir).select(
            "modelo_version", "actual_class", "predicted_class", *PROBABILITY_COLUMNS
        )
    )
    metrics = summary_metrics(
        confusion_counts(labelled, "modelo_version"), "modelo_version"
    )
    return metrics.select("modelo_version", "n", *HEADLINE_METRICS).join(
        weighted_auc(labelled, "modelo_version"), "modelo_version"
    )


def class_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the confusion matrix, precision, recall and F1 per class and model version, and publish them with averages."""
    confusion = confusion_counts(
        _load_evaluated_predictions(spark, data_dir), "modelo_version"
    )
    report = pin(per_class_report(confusion, "modelo_version"))
    Store(spark, output_dir).publish(
        class_report=with_averages(report, "modelo_version")
    )
    return report


def fairness_by_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute metrics and high-risk rates by sector, guarantee and dispute status, and publish the largest gaps."""
    fairness = pin(_compute_fairness(spark, data_dir))
    Store(spark, output_dir).publish(fairness_gaps=max_fairness_gaps(fairness))
    return fairness


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two groups with the largest disparity for each attribute and metric."""
    return max_fairness_gaps(_compute_fairness(spark, data_dir))


def review_cases(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most confident errors and least confident predictions, using each invoice's last before payment."""
    latest_predictions = last_per_group(
        _load_evaluated_predictions(spark, data_dir), ["fecha_corte"], ["factura_id"]
    )
    candidates = explode_labels(
        latest_predictions,
        "lista",
        {"error_confiado": "predicted_class != actual_class", "frontera": "true"},
    )
    sort_keys = [
        F.expr("if(lista = 'frontera', confidence, -confidence)"),
        "factura_id",
    ]
    return top_per_group(candidates, sort_keys, ["lista"], limit).selectExpr(
        "lista",
        "posicion",
        "factura_id",
        "fecha_corte",
        "actual_class",
        "predicted_class",
        "confidence",
        f"abs(confidence - 1D / {len(CLASSES)}) AS margen",
    )


def closing_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each paid invoice's last prediction with its actual outcome.

    ``error_direccion`` flags a high-risk outcome that was predicted as a mild delay or on time. ``acierto_preventivo``
    flags a late payment that had a high-risk prediction before the due date. Publishes both rates and the confusion
    matrix with business labels.
    """
    early_warning_expr = f"bool_or(fecha_corte < fecha_vencimiento AND predicted_class IN {_HIGH_RISK_SQL})"
    paid_invoices = summarise(
        _load_evaluated_predictions(spark, data_dir),
        "factura_id",
        "actual_class",
        final="max(struct(fecha_corte, predicted_class))",
        warned=early_warning_expr,
    )
    audit = pin(
        paid_invoices.selectExpr(
            "factura_id",
            "final.fecha_corte",
            "actual_class",
            "final.predicted_class",
            f"final.predicted_class NOT IN {_HIGH_RISK_SQL} AND actual_class IN {_HIGH_RISK_SQL} AS error_direccion",
            f"warned AND {_PAID_LATE} AS acierto_preventivo",
        )
    )
    rates = summarise(
        audit,
        n_facturas="count(*)",
        tasa_error_direccion="avg(int(error_direccion))",
        tasa_acierto_preventivo="avg(int(acierto_preventivo))",
    )
    Store(spark, output_dir).publish(
        business_confusion_matrix=_business_confusion_matrix(audit), closing_rates=rates
    )
    return audit


def calibration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed late-payment rate in ten equal-width bins of predicted probability."""
    binned = with_sql(
        _load_evaluated_predictions(spark, data_dir),
        banda="int(least(floor(10 * any_late_probability), 9))",
    )
    return summarise(
        binned,
        "modelo_version",
        "banda",
        n="count(*)",
        prob_media="avg(any_late_probability)",
        n_atrasadas=f"count_if({_PAID_LATE})",
        tasa_real=f"count_if({_PAID_LATE}) / count(*)",
    )


def top_k_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capture rate and lift of late payments in the top 10, 20 and 30 percent by priority score."""
    labelled = _load_evaluated_predictions(spark, data_dir).selectExpr(
        "modelo_version",
        "prediccion_id",
        "priority_score_0_100",
        f"{_PAID_LATE} AS late",
    )
    ranked = with_row_number(
        pin(labelled), [priority_sort_key(), "prediccion_id"], ["modelo_version"]
    )
    exploded = ranked.withColumn("top_pct", F.explode(F.lit(list(CAPTURE_PERCENTS))))
    capture_rates = summarise(
        with_sql(
            exploded,
            n="posicion_total",
            n_top="(posicion_total * top_pct + 99) div 100",
        ),
        "modelo_version",
        "top_pct",
        "n",
        "n_top",
        n_capturadas="count_if(late AND posicion <= n_top)",
        captura="try_divide(count_if(late AND posicion <= n_top), count_if(late))",
    )
    return with_sql(capture_rates, lift="captura * n / n_top")


def _load_evaluated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_predictions(
        *read_tables(spark, data_dir, "predicciones_factura", "facturas")
    )


def _compute_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions, invoices, clients, contacts = read_tables(
        spark, data_dir, "predicciones_factura", "facturas", "clientes", "gestiones"
    )
    labelled = get_labelled_predictions(predictions, invoices).join(
        select_client_attributes(clients), "cliente_id"
    )
    enriched = with_sql(
        with_contact_state(labelled, contacts.filter("contacto_exitoso")),
        sector=f"if(sector IN {to_sql_list(SECTORS)}, sector, NULL)",
        tiene_disputa_activa="still_disputed",
    )
    return group_fairness(enriched, FAIRNESS_ATTRIBUTES)


def _business_confusion_matrix(audit: DataFrame) -> DataFrame:
    cells = per_class_report(confusion_counts(audit)).unpivot(
        "clase", list(PREDICTION_COLUMN_CLASSES), "predicted", "n"
    )
    predicted_labels = {
        column: CLASS_LABELS[class_name]
        for column, class_name in PREDICTION_COLUMN_CLASSES.items()
    }
    return cells.select(
        translate(F.col("clase"), CLASS_LABELS).alias("etiqueta_real"),
        translate(F.col("predicted"), predicted_labels).alias("etiqueta_predicha"),
        "n",
    )
