"""Measure feature drift between train and test sets, and model degradation on data slices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import SECTOR_FLAGS
from dunlin.features.predictors import NUMERIC_PREDICTORS, prepare_snapshots
from dunlin.functions.cutoff import has_valid_class
from dunlin.models.registry import get_production_model
from dunlin.models.training import TEST, TRAIN, labelled_rows
from dunlin.operators.classification import (
    MIN_GROUP_ROWS,
    confusion_counts,
    summary_metrics,
)
from dunlin.operators.distributions import drift
from dunlin.operators.frames import explode_labels, union_by_name
from dunlin.operators.quantiles import exact_quantiles, value_counts
from dunlin.operators.splits import split_by_time
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table
from dunlin.sources.workspace import pin

CRITICAL_PERCENTILE = 75


def feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the train/test population stability index and Kolmogorov-Smirnov distance per numeric predictor."""
    drift_stats = drift(labelled_rows(spark, data_dir), NUMERIC_PREDICTORS, TRAIN)
    report = drift_stats.withColumnsRenamed(
        {"baseline_mean": "media_train", "other_mean": "media_test"}
    )
    return (
        Store(spark, output_dir)
        .publish(drift=report.orderBy(F.desc("psi"), "variable"))
        .read("drift")
    )


def slice_degradation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved model on each sector, on clients with the worst payment history and on the latest invoices."""
    model = get_production_model(spark, data_dir, model_dir)
    labelled_df = labelled_rows(spark, data_dir)
    snapshots = read_table(spark, data_dir, "features_ml")
    days_late_counts = value_counts(labelled_df.filter(TRAIN), ["mora_promedio_hist"])
    critical_threshold = (
        exact_quantiles(days_late_counts, {"edge": CRITICAL_PERCENTILE})
        .agg(F.max("edge"))
        .first()[0]
    )
    slice_filters = {
        "baseline": "true",
        **{name: f"{name} = 1" for name in SECTOR_FLAGS},
        "cartera_critica": "mora_promedio_hist >= critical_from",
    }
    scored_df = model.score(
        labelled_df.filter(TEST).withColumn("critical_from", F.lit(critical_threshold))
    )
    future_invoices = split_by_time(snapshots).filter("periodo = 'futuro'")
    future_snapshots = prepare_snapshots(
        snapshots.filter(has_valid_class()).join(
            future_invoices, "factura_id", "left_semi"
        )
    )
    confusion_df = union_by_name(
        confusion_counts(
            explode_labels(scored_df, "escenario", slice_filters), "escenario"
        ),
        model.confusion(future_snapshots).withColumn(
            "escenario", F.lit("temporal_futuro")
        ),
    )
    metrics = summary_metrics(confusion_df, "escenario").filter(
        f"n >= {MIN_GROUP_ROWS} OR escenario IN ('baseline', 'temporal_futuro')"
    )
    return with_degradation(
        metrics.selectExpr(
            "escenario", "n AS n_filas", "f1_macro", "balanced_accuracy", "recall_90"
        )
    )


def with_degradation(results: DataFrame) -> DataFrame:
    """Add each scenario's percentage drop in macro F1 relative to the ``baseline`` scenario."""
    results = pin(results)
    baseline_f1 = (
        results.filter("escenario = 'baseline'").agg(F.max("f1_macro")).first()[0]
    )
    return results.withColumn(
        "degradacion_pct", 100 * (1 - F.try_divide("f1_macro", F.lit(baseline_f1)))
    )
