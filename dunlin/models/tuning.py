"""Grid search over the logistic model's hyperparameters, using a validation split grouped by invoice."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.models.logistic import (
    LogisticModel,
    LogisticTrainer,
    LogisticParams,
    confusions_by_side,
)
from dunlin.models.training import TRAIN, TrainingSet
from dunlin.operators.classification import summary_metrics
from dunlin.operators.frames import map_concurrently, create_small_table, summarise
from dunlin.operators.splits import require_valid_split, stratified_split
from dunlin.sources.workspace import pin

# Candidate values for each hyperparameter. Experiments are numbered with the last hyperparameter varying fastest.
PARAM_GRID = {
    "c": (0.01, 0.1, 1.0, 10.0, 100.0),
    "class_weight": ("none", "balanced"),
    "max_iter": (200, 500),
    "tol": (0.001, 0.0001),
}
VALIDATION_PERCENT = 25
F1_TOLERANCE = 0.005

_EXPERIMENT_SCHEMA = (
    "experiment_id int, c double, class_weight string, max_iter int, tol double, f1_fit double, f1_valid double, "
    "balanced_accuracy_valid double, gap double, converged boolean, rank_valid int, selected boolean"
)


class TrialResult(NamedTuple):
    """Training and validation metrics for one trial."""

    f1_fit: float
    f1_valid: float
    balanced_accuracy_valid: float
    gap: float
    converged: bool


class GridSearchResult(NamedTuple):
    """All experiments, the selected hyperparameters, and the sizes of the training and validation splits."""

    experiments: DataFrame
    selected: LogisticParams
    split_report: DataFrame


def run_grid_search(train: DataFrame) -> GridSearchResult:
    """Search the grid on pinned training data and select the best converged settings near the top validation F1."""
    splits_df = pin(
        stratified_split(train, VALIDATION_PERCENT).select(
            "factura_id", "conjunto", "n_filas"
        )
    )
    require_valid_split(train, splits_df)
    rows = pin(train.drop("conjunto").join(splits_df.drop("n_filas"), "factura_id"))
    trainer = LogisticTrainer(TrainingSet(rows.filter(TRAIN)))

    grid = [LogisticParams(*values) for values in product(*PARAM_GRID.values())]
    base_grid = [
        settings
        for settings in grid
        if settings.max_iter == min(PARAM_GRID["max_iter"])
    ]
    models: dict[LogisticParams, LogisticModel] = {}
    for fitted in map_concurrently(
        train.sparkSession,
        lambda settings: _fit_iteration_limits(trainer, settings),
        base_grid,
    ):
        models |= fitted
    results = _evaluate_models(models, rows)

    ranking = rank_settings({settings: results[settings] for settings in grid})
    selected = select_settings(ranking, results)
    experiments = (
        (
            experiment_id,
            *settings,
            *results[settings],
            ranking.index(settings) + 1,
            settings == selected,
        )
        for experiment_id, settings in enumerate(grid, 1)
    )
    named_splits_df = splits_df.withColumn(
        "lado", F.when(F.expr(TRAIN), "ajuste").otherwise("validacion")
    )
    report_df = summarise(
        named_splits_df, "lado", facturas="count(*)", filas="sum(n_filas)"
    )
    return GridSearchResult(
        create_small_table(train.sparkSession, experiments, _EXPERIMENT_SCHEMA),
        selected,
        report_df,
    )


def rank_settings(results: dict[LogisticParams, TrialResult]) -> list[LogisticParams]:
    """Rank settings by highest validation scores, then lowest F1 gap and ``max_iter``. Ties keep their input order."""

    def sort_key(settings: LogisticParams) -> tuple:
        result = results[settings]
        return (
            -result.f1_valid,
            -result.balanced_accuracy_valid,
            result.gap,
            settings.max_iter,
        )

    return sorted(results, key=sort_key)


def select_settings(
    ranking: list[LogisticParams], results: dict[LogisticParams, TrialResult]
) -> LogisticParams:
    """Return the top-ranked converged settings within ``F1_TOLERANCE`` of the best, falling back to the best."""
    min_f1 = results[ranking[0]].f1_valid - F1_TOLERANCE
    eligible = (
        settings
        for settings in ranking
        if results[settings].converged and results[settings].f1_valid >= min_f1
    )
    return next(eligible, ranking[0])


def _fit_iteration_limits(
    trainer: LogisticTrainer, settings: LogisticParams
) -> dict[LogisticParams, LogisticModel]:
    """Fit a model per ``max_iter`` value, reusing a converged model since a higher limit would give the same result."""
    models, converged = {}, False
    for max_iter in sorted(PARAM_GRID["max_iter"]):
        trial_settings = settings._replace(max_iter=max_iter)
        if not converged:
            model = trainer.fit(trial_settings)
            converged = model.iterations < max_iter
        models[trial_settings] = model
    return models


def _evaluate_models(
    models: dict[LogisticParams, LogisticModel], rows: DataFrame
) -> dict[LogisticParams, TrialResult]:
    unique_models = list({model.version: model for model in models.values()}.values())
    metrics = summary_metrics(
        confusions_by_side(unique_models, rows), "model", "conjunto"
    ).collect()
    split_metrics = {
        (unique_models[row.model].version, row.conjunto): row for row in metrics
    }
    if not any(row.conjunto == "test" for row in metrics):
        raise InputError(
            "There are too few train invoices to hold any out for validation"
        )

    def build_result(settings: LogisticParams, model: LogisticModel) -> TrialResult:
        fit = split_metrics[model.version, "train"]
        valid = split_metrics[model.version, "test"]
        converged = model.iterations < settings.max_iter
        return TrialResult(
            fit.f1_macro,
            valid.f1_macro,
            valid.balanced_accuracy,
            fit.f1_macro - valid.f1_macro,
            converged,
        )

    return {
        settings: build_result(settings, model) for settings, model in models.items()
    }
