"""Reports on predictions over time, per invoice and per scoring run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import CLASS_LABELS
from dunlin.defaults import CUTOFF_DATE
from dunlin.functions.common import translate
from dunlin.functions.cutoff import (
    classify_days_late,
    is_active,
    is_paid,
    is_withdrawn,
    mask_until_paid,
)
from dunlin.functions.scores import PROBABILITY_COLUMNS, priority_band, with_scores
from dunlin.models.history import get_latest_predictions
from dunlin.operators.frames import summarise, with_sql
from dunlin.operators.ordered import with_row_number
from dunlin.operators.spans import sum_spans_by_day
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table, read_tables

PENDING = "pendiente"


def prediction_history(
    spark: SparkSession, data_dir: str, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Return each invoice's stored predictions up to the cutoff date, with the actual outcome only if known by then."""
    return _build_history(spark, data_dir, cutoff_date).select(
        "prediccion_id",
        "factura_id",
        F.col("orden").cast("int"),
        "fecha_corte",
        "predicted_class",
        "any_late_probability",
        "high_risk_probability",
        "priority_score_0_100",
        priority_band().alias("nivel"),
        mask_until_paid("fecha_pago_real", cutoff_date).alias("fecha_pago_real"),
        mask_until_paid("dias_mora_real", cutoff_date).alias("dias_mora_real"),
        "resultado_real",
    )


def recent_prediction_cards(
    spark: SparkSession, data_dir: str, cutoff_date: date = CUTOFF_DATE, limit: int = 8
) -> DataFrame:
    """Format each invoice's latest predictions for collectors, with a label, rounded percentages and a correctness flag."""
    recent = _build_history(spark, data_dir, cutoff_date).filter(
        F.col("orden") > F.col("orden_total") - limit
    )
    return recent.withColumn(
        "etiqueta", translate(F.col("predicted_class"), CLASS_LABELS)
    ).selectExpr(
        "prediccion_id",
        "factura_id",
        "int(orden_total - orden + 1) AS antiguedad",
        "fecha_corte",
        "etiqueta",
        *(
            f"int(round(100 * {name})) AS {name.replace('prob', 'pct')}"
            for name in PROBABILITY_COLUMNS
        ),
        "resultado_real",
        f"nullif(resultado_real, '{PENDING}') = predicted_class AS acierto",
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise changes in each invoice's priority score and predicted class between consecutive scoring dates."""
    scored = with_scores(
        get_latest_predictions(read_table(spark, data_dir, "predicciones_factura"))
    )
    window_sql = "OVER (PARTITION BY factura_id ORDER BY fecha_corte)"
    changes = with_sql(
        scored,
        change=f"abs(priority_score_0_100 - lag(priority_score_0_100) {window_sql})",
        switched=f"predicted_class != lag(predicted_class) {window_sql}",
    )
    return summarise(
        changes,
        "factura_id",
        n_cortes="count(*)",
        cambio_medio="avg(change)",
        cambio_max="max(change)",
        rango="max(priority_score_0_100) - min(priority_score_0_100)",
        cambios_clase="count_if(switched)",
    ).filter("n_cortes > 1")


def scoring_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the log of scoring runs from the prediction history, with each run's coverage of the active invoices."""
    predictions, invoices = read_tables(
        spark, data_dir, "predicciones_factura", "facturas"
    )
    run_keys = ("fecha_corte", "modelo_version")
    per_invoice = summarise(
        predictions,
        *run_keys,
        "factura_id",
        scorings="count(*)",
        earliest="min(created_at)",
        latest="max(created_at)",
    )
    runs = summarise(
        per_invoice.join(invoices, "factura_id", "left").withColumn(
            "active", is_active(F.col("fecha_corte"))
        ),
        *run_keys,
        n_predicciones="sum(scorings)",
        total_facturas_evaluadas="count(*)",
        primera_at="min(earliest)",
        ultima_at="max(latest)",
        n_activas_evaluadas="count_if(active)",
    )
    active_spans = invoices.filter(~is_withdrawn()).selectExpr(
        "fecha_emision AS start", "fecha_pago_real AS stop", "1 AS amount"
    )
    active_counts = sum_spans_by_day(
        predictions.selectExpr("fecha_corte AS day"), active=active_spans
    ).selectExpr("day AS fecha_corte", "bigint(active) AS n_activas")
    run_log = runs.join(active_counts, "fecha_corte").select(
        *runs.columns[:-1], "n_activas", "n_activas_evaluadas"
    )
    return (
        Store(spark, output_dir)
        .publish(scoring_run_log=run_log)
        .read("scoring_run_log")
    )


def _build_history(spark: SparkSession, data_dir: str, cutoff_date: date) -> DataFrame:
    predictions, invoices = read_tables(
        spark, data_dir, "predicciones_factura", "facturas"
    )
    predictions_to_date = predictions.filter(F.col("fecha_corte") <= cutoff_date).drop(
        "cliente_id"
    )
    numbered = with_row_number(
        predictions_to_date,
        ["fecha_corte", "created_at", "prediccion_id"],
        ["factura_id"],
        "orden",
    )
    outcome = F.when(
        is_paid(cutoff_date),
        F.coalesce("target_mora", classify_days_late("dias_mora_real")),
    )
    return with_scores(numbered.join(invoices, "factura_id")).withColumn(
        "resultado_real", F.coalesce(outcome, F.lit(PENDING))
    )
