"""Sensitivity analysis: measure how each setting in an experiment grid affects the score."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.defaults import SEED
from dunlin.functions.common import concat_in_order
from dunlin.operators.frames import create_small_table, summarise, with_sql
from dunlin.operators.quantiles import unpivot_numeric

SURROGATE_PARAMS = {
    "numTrees": 300,
    "minInstancesPerNode": 2,
    "featureSubsetStrategy": "all",
}


def cell_scores(
    experiments: DataFrame, factors: Iterable[Sequence[str]], score_col: str
) -> DataFrame:
    """Compute the mean ``score`` for each level (``valor``) of each ``factor``.

    A factor is one setting, or several joined by ``+``. Experiments with a null score, or to which a setting does not
    apply, are excluded from that factor's cells.
    """
    dtypes = dict(experiments.dtypes)

    def format_setting(setting: str) -> str:
        return (
            f"format_number({setting}, '0.##########')"
            if dtypes[setting] == "double"
            else f"string({setting})"
        )

    cell_exprs = [
        f"'{'+'.join(factor)}', " + " || '+' || ".join(map(format_setting, factor))
        for factor in factors
    ]
    unpivoted = experiments.selectExpr(
        "experiment_id",
        score_col,
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (factor, valor)",
    )
    return summarise(
        unpivoted.dropna(),
        "factor",
        "valor",
        score=f"avg({score_col})",
        first_id="min(experiment_id)",
    )


def factor_effects(cells: DataFrame, relevance_threshold: float) -> DataFrame:
    """Return each factor's best level and the range of its cell scores. Ties go to the earliest experiment."""
    return summarise(
        cells,
        "factor",
        n_celdas="int(count(*))",
        maximo="max(score)",
        minimo="min(score)",
        rango="max(score) - min(score)",
        mejor_valor="max_by(valor, struct(round(score, 12), -first_id))",
        relevante=f"max(score) - min(score) >= {relevance_threshold}",
    )


def stable_zones(cells: DataFrame, tolerance: float) -> DataFrame:
    """Return each factor's levels that score within ``tolerance`` of the best.

    Also reports the standard deviation of the score differences between consecutive levels.
    """
    score_deltas = with_sql(
        cells,
        near_best=f"score >= max(score) OVER (PARTITION BY factor) - {tolerance}",
        step="score - lag(score) OVER (PARTITION BY factor ORDER BY first_id)",
    )
    return score_deltas.groupBy("factor").agg(
        concat_in_order(F.when(F.col("near_best"), F.col("valor")), "first_id").alias(
            "zona_estable"
        ),
        F.stddev_pop("step").alias("dispersion_saltos"),
    )


def rank_correlations(
    experiments: DataFrame, settings: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the Spearman correlation between each numeric setting and the score."""

    def average_rank_sql(column: str) -> str:
        tie_count = f"count(*) OVER (PARTITION BY variable, {column})"
        return f"rank() OVER (PARTITION BY variable ORDER BY {column}) + ({tie_count} - 1) / 2"

    ranked = with_sql(
        unpivot_numeric(experiments, settings, [score_col]),
        x=average_rank_sql("value"),
        y=average_rank_sql(score_col),
    )
    correlations = summarise(
        ranked,
        "variable",
        spearman="try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))",
    )
    return correlations.withColumnRenamed("variable", "factor")


def surrogate_importances(
    experiments: DataFrame, settings: Sequence[str], score_col: str
) -> DataFrame:
    """Fit a random forest that predicts the score from the settings and return its feature importances."""
    dtypes = dict(experiments.dtypes)
    index_cols = {
        name: f"{name}_index" for name in settings if dtypes[name] == "string"
    }
    stages = [
        *(
            StringIndexer(inputCol=name, outputCol=index_col)
            for name, index_col in index_cols.items()
        ),
        VectorAssembler(
            inputCols=[index_cols.get(name, name) for name in settings],
            outputCol="features",
        ),
        RandomForestRegressor(labelCol=score_col, seed=SEED, **SURROGATE_PARAMS),
    ]
    importances = (
        Pipeline(stages=stages)
        .fit(experiments)
        .stages[-1]
        .featureImportances.toArray()
        .tolist()
    )
    return create_small_table(
        experiments.sparkSession,
        zip(settings, importances),
        "factor string, importancia_bosque double",
    )
