"""Stress test the saved model with perturbed inputs, schema mismatches and large batches, without refitting it."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.features.predictors import LABEL_COLUMN, PREDICTORS
from dunlin.functions.significance import student_t_p
from dunlin.models.perturbation import (
    FEATURE_GROUPS,
    SCENARIOS,
    SEEDS,
    compute_perturbed_confusion,
)
from dunlin.models.registry import get_production_model
from dunlin.models.training import TEST, labelled_rows
from dunlin.operators.classification import (
    confusion_counts,
    per_class_report,
    summary_metrics,
    with_averages,
)
from dunlin.operators.frames import (
    map_concurrently,
    create_small_table,
    repartition_across_cores,
    summarise,
    with_sql,
)
from dunlin.operators.quantiles import exact_quantiles, value_counts
from dunlin.sources.store import Store
from dunlin.sources.workspace import pin

VOLUME_MULTIPLIERS = (10, 50, 100)
Z_95 = 1.96


def robustness_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure macro F1 degradation from noise, missing values and amount outliers in the test set, over ten seeds.

    Publishes the baseline metrics, per-run metrics, per-scenario summary and settings.
    """
    model = get_production_model(spark, data_dir, model_dir)
    test_df = _load_test_rows(spark, data_dir)
    with Store(spark, output_dir).release() as release:
        baseline_confusion = pin(model.confusion(test_df))
        release.replace(
            scenario_runs=summary_metrics(
                compute_perturbed_confusion(model, test_df, baseline_confusion),
                "escenario",
                "seed",
            )
        )
        settings = {
            "scenarios": [scenario._asdict() for scenario in SCENARIOS],
            "seeds": list(SEEDS),
            "groups": FEATURE_GROUPS,
        }
        release.document(
            "scenario_settings", {"model_version": model.version, **settings}
        )
        release.replace(
            baseline_metrics=summary_metrics(baseline_confusion),
            baseline_class_report=with_averages(per_class_report(baseline_confusion)),
        )
        baseline_f1 = release.read("baseline_metrics").first().f1_macro
        release.replace(
            scenario_summary=summarise_runs(
                release.read("scenario_runs"), baseline_f1, len(SEEDS)
            )
        )
        return release.read("scenario_summary")


def summarise_runs(runs: DataFrame, baseline_f1: float, num_runs: int) -> DataFrame:
    """Summarise macro F1 per scenario: mean, standard deviation, degradation from the baseline and t-test p-value."""
    summary = summarise(
        runs,
        "escenario",
        n_runs="int(count(*))",
        n_filas="max(n)",
        f1_baseline=f"{baseline_f1}D",
        f1_mean="avg(f1_macro)",
        f1_std="if(min(f1_macro) = max(f1_macro), 0, stddev_samp(f1_macro))",
    )
    standard_error = F.col("f1_std") / math.sqrt(num_runs)
    return summary.withColumns(
        {
            "ci95": Z_95 * standard_error,
            "degradation_pct": 100 * (1 - F.try_divide("f1_mean", "f1_baseline")),
            "p_value": student_t_p(
                F.try_divide(F.col("f1_mean") - baseline_f1, standard_error),
                num_runs - 1,
            ),
        }
    )


def stress_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Check that scoring handles extreme inputs, an extra column and large batches, and rejects a missing column."""
    model = get_production_model(spark, data_dir, model_dir)
    test_df = _load_test_rows(spark, data_dir)
    scenario_inputs = {
        "baseline": test_df,
        "inputs_extremos": _with_extreme_values(test_df),
        "columna_extra": with_sql(test_df, columna_desconocida="'sin uso'"),
        "columna_faltante": test_df.drop("monto"),
        **{
            f"volumen_{multiplier}x": with_sql(
                repartition_across_cores(test_df),
                copia=f"explode(sequence(1, {multiplier}))",
            )
            for multiplier in VOLUME_MULTIPLIERS
        },
    }

    def run_scenario(name: str) -> tuple:
        try:
            scored_df = model.score(scenario_inputs[name])
        except InputError:
            return name, scenario_inputs[name].count(), "falla_controlada", None, None
        validated_df = with_sql(
            scored_df,
            predicted_class="if(confidence BETWEEN 0 AND 1, predicted_class, NULL)",
        )
        confusion_df = pin(confusion_counts(validated_df))
        is_complete = confusion_df.filter("predicted_class IS NULL").isEmpty()
        status = "prediccion_completa" if is_complete else "prediccion_incompleta"
        metrics = summary_metrics(confusion_df).first()
        return name, metrics.n, status, metrics.f1_macro, metrics.accuracy

    schema = "escenario string, n_filas bigint, resultado string, f1_macro double, accuracy double"
    return create_small_table(
        spark, map_concurrently(spark, run_scenario, scenario_inputs), schema
    )


def _load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    test_df = pin(
        labelled_rows(spark, data_dir)
        .filter(TEST)
        .selectExpr(LABEL_COLUMN, *PREDICTORS)
    )
    if test_df.isEmpty():
        raise InputError("There are no test rows")
    return test_df


def _with_extreme_values(test_df: DataFrame) -> DataFrame:
    counts = value_counts(test_df, ["monto", "ratio_monto", "num_no_contesta_cons"])
    quantiles = {
        row.variable: row
        for row in exact_quantiles(counts, {"p99": 99, "top": 100}).collect()
    }
    extreme_values = {
        "monto": 25 * quantiles["monto"].p99,
        "ratio_monto": 15 * quantiles["ratio_monto"].p99,
        "num_no_contesta_cons": quantiles["num_no_contesta_cons"].top + 20,
        "dias_hasta_vence": -365,
        "dias_hasta_vence_pos": 0,
        "tasa_contacto_cliente": 1.8,
        "tasa_cumplimiento": -0.25,
    }
    return test_df.withColumns(
        {name: F.lit(value) for name, value in extreme_values.items()}
    )
