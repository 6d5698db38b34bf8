"""Consolidated report of all robustness experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.common import first_match, translate
from dunlin.models.classifier import Classifier
from dunlin.models.logistic import LogisticTrainer
from dunlin.models.registry import get_default_model, load_model
from dunlin.models.training import TEST, TRAIN, TrainingSet, labelled_rows
from dunlin.models.tuning import run_grid_search
from dunlin.operators.classification import summary_metrics
from dunlin.operators.frames import map_concurrently, union_by_name, summarise, with_sql
from dunlin.operators.ordered import with_row_number
from dunlin.plans.robustness.shifts import slice_degradation, with_degradation
from dunlin.plans.robustness.stress import robustness_scenarios, stress_scoring
from dunlin.sources.store import Store
from dunlin.sources.workspace import pin

# Minimum percentage drop in macro F1 for each severity level; smaller drops are rated "Baja".
SEVERITY_THRESHOLDS = {"Critica": 30, "Alta": 10, "Media": 3}
UNMEASURED = "Sin medida"

MITIGATIONS = {
    "perturbacion": "Vigilar nulos y rangos de cada fuente antes de puntuar",
    "deriva": "Seguir la deriva por segmento y reentrenar con facturas recientes",
    "estres": "Rechazar lotes con columnas ausentes o valores fuera de rango",
    "ajuste": "Cambiar de configuracion solo si mejora en test",
}


def robustness_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    search_dir: str | None = None,
) -> DataFrame:
    """Combine baseline, perturbation, drift, stress test and tuning results, ordered by descending F1 degradation.

    Loads the tuned model that ``logistic_grid_search`` saved to ``search_dir``, or runs the search if none is given.
    Scenarios without predictions, such as the expected failure on a missing column, have null degradation: they sort
    last and are excluded from the worst cases. Publishes the report, the worst cases and a risk matrix.
    """
    labelled_df = pin(labelled_rows(spark, data_dir))
    trainer = (
        None if search_dir else LogisticTrainer(TrainingSet(labelled_df.filter(TRAIN)))
    )
    if trainer and not model_dir:
        # The tuned and default models use the same training rows, so share the trainer to preprocess them only once.
        get_default_model(spark, data_dir, trainer.fit)

    def get_tuned_model() -> Classifier:
        if trainer:
            return trainer.fit(run_grid_search(labelled_df.filter(TRAIN)).selected)
        return load_model(Store(spark, search_dir))

    experiments = {
        "perturbacion": lambda: robustness_scenarios(
            spark, data_dir, None, model_dir
        ).withColumnRenamed("f1_mean", "f1_macro"),
        "deriva": lambda: slice_degradation(spark, data_dir, model_dir),
        "estres": lambda: stress_scoring(spark, data_dir, model_dir).filter(
            "escenario != 'baseline'"
        ),
        "ajuste": lambda: _evaluate_tuned_model(
            get_tuned_model(), labelled_df.filter(TEST)
        ),
    }

    def run_experiment(family: str) -> DataFrame:
        family_expr = f"if(escenario = 'baseline', 'baseline', '{family}') AS familia"
        return experiments[family]().selectExpr(
            family_expr, "escenario", "n_filas", "f1_macro"
        )

    results = with_degradation(
        union_by_name(*map_concurrently(spark, run_experiment, experiments))
    )
    degradation = F.col("degradacion_pct")
    severity_rules = [
        (degradation.isNull(), UNMEASURED),
        *(
            (degradation >= threshold, name)
            for name, threshold in SEVERITY_THRESHOLDS.items()
        ),
    ]
    ranked_df = with_row_number(
        results, [degradation.isNull(), 0.0 - degradation, "escenario"]
    ).withColumns(
        {
            "severidad": first_match(severity_rules, "Baja"),
            "mitigacion": translate(F.col("familia"), MITIGATIONS),
        }
    )
    worst_case_expr = "degradacion_pct IS NOT NULL AND posicion = min(posicion) OVER (PARTITION BY familia)"
    report = pin(
        with_sql(ranked_df, peor_de_familia=worst_case_expr).drop("posicion_total")
    ).orderBy("posicion")
    risk_matrix = summarise(
        report.filter("familia != 'baseline'"),
        "familia",
        "severidad",
        "mitigacion",
        n_escenarios="count(*)",
        peor_escenario="min_by(escenario, posicion)",
    )
    Store(spark, output_dir).publish(
        robustness_report=report,
        worst_cases=report.filter("peor_de_familia"),
        risk_matrix=risk_matrix,
    )
    return report


def _evaluate_tuned_model(model: Classifier, test_df: DataFrame) -> DataFrame:
    metrics = summary_metrics(model.confusion(test_df))
    return metrics.selectExpr(
        "'modelo_ajustado' AS escenario", "n AS n_filas", "f1_macro"
    )
