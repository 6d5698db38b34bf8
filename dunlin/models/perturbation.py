"""Perturb test data to measure model robustness.

All runs of all scenarios are generated in one pass: each row is replicated per run, with the run settings as columns.
Random values are hashes of the row number, seed and column, so reruns and task retries are deterministic.
"""

import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dunlin.features.predictors import LABEL_COLUMN, NUMERIC_PREDICTORS, PREDICTORS
from dunlin.functions.common import deterministic_uniform_sql
from dunlin.models.classifier import Classifier
from dunlin.operators.frames import (
    create_small_table,
    repartition_across_cores,
    union_by_name,
    summarise,
    explode_variants,
)
from dunlin.operators.ordered import with_random_row_number
from dunlin.operators.quantiles import unpivot_numeric
from dunlin.sources.workspace import pin

SEEDS = range(101, 111)
MAX_DISCRETE_VALUES = 5

# Amount columns scaled in outlier scenarios, and groups of predictors that go missing together when a source fails.
AMOUNT_COLUMNS = ("monto", "monto_promedio_hist", "ratio_monto")
FEATURE_GROUPS = {
    "contact": (
        "num_gestiones_factura",
        "num_no_contesta_cons",
        "dias_desde_ultima_gestion",
        "ultimo_resultado_enc",
        "tasa_contacto_cliente",
        "sin_gestion_previa",
        "intensidad_gestion",
        "friccion_contacto",
    ),
    "promise": (
        "tiene_promesa_activa",
        "num_promesas_rotas",
        "promesas_total",
        "tasa_cumpl_promesas",
        "ratio_promesas_rotas",
    ),
    "history": (
        "num_facturas_prev",
        "moras_consecutivas",
        "mora_promedio_hist",
        "mora_ultimo_tramo",
        "tasa_cumplimiento",
        "monto_promedio_hist",
    ),
}


class Scenario(NamedTuple):
    """Perturbation settings. Outliers are applied first, then missing values, then noise."""

    escenario: str
    outlier_factor: int = 1
    outlier_percent: int = 0
    missing_continuous: float = 0.0
    missing_contact: float = 0.0
    missing_promise: float = 0.0
    missing_history: float = 0.0
    noise: float = 0.0

    @property
    def is_random(self) -> bool:
        """Whether the result depends on the seed. False with no outliers, no noise and missing rates of only 0 or 1."""
        null_rates = {
            self.missing_continuous,
            self.missing_contact,
            self.missing_promise,
            self.missing_history,
        }
        return self.outlier_factor != 1 or self.noise > 0 or not null_rates <= {0, 1}

    @property
    def only_inflates(self) -> bool:
        """Whether the scenario only injects outliers, leaving all other rows unchanged."""
        return self.outlier_factor != 1 and self == Scenario(
            self.escenario, self.outlier_factor, self.outlier_percent
        )


SCENARIOS = (
    *(Scenario(f"noise_{percent}", noise=percent / 100) for percent in (5, 10, 20)),
    *(
        Scenario(f"missing_{percent}", missing_continuous=percent / 100)
        for percent in (5, 15, 30)
    ),
    Scenario("missing_contact", missing_contact=1.0),
    Scenario("missing_promise", missing_promise=1.0),
    Scenario("missing_history", missing_history=1.0),
    *(
        Scenario(f"outlier_{factor}x_{percent}", factor, percent)
        for factor, percent in ((3, 5), (5, 5), (10, 5), (5, 10))
    ),
    Scenario(
        "combined", outlier_factor=10, outlier_percent=5, missing_contact=0.5, noise=0.2
    ),
)

_RUN_SCHEMA = (
    "escenario string, seed int, outlier_factor int, outlier_rows bigint, outlier_start bigint, noise double, "
    "missing_continuous double, missing_contact double, missing_promise double, missing_history double, "
    "outliers_only boolean, sign int"
)


def get_continuous_predictors(df: DataFrame) -> list[Row]:
    """Return ``deviation``, ``low`` and ``high`` for each numeric predictor with more than five distinct values."""
    # The HLL sketch is exact at such low cardinalities.
    stats_df = summarise(
        unpivot_numeric(df, NUMERIC_PREDICTORS).dropna(),
        "variable",
        distinct_values="hll_sketch_estimate(hll_sketch_agg(xxhash64(value)))",
        deviation="stddev_samp(value)",
        low="min(value)",
        high="max(value)",
    )
    return sorted(
        stats_df.filter(F.col("distinct_values") > MAX_DISCRETE_VALUES).collect()
    )


def apply_perturbations(
    df: DataFrame,
    scenarios: Sequence[Scenario] = SCENARIOS,
    seeds: Sequence[int] = SEEDS,
    sparse: bool = False,
) -> DataFrame:
    """Return one perturbed copy of the pinned ``df`` per ``escenario`` and ``seed``. Labels are never modified.

    ``sparse`` omits redundant copies and adds a ``sign`` column. Deterministic scenarios then use only the first seed,
    and outlier-only scenarios emit only the outlier rows, each paired with its original row with sign -1.
    """
    continuous_stats = {
        stats.variable: stats for stats in get_continuous_predictors(df)
    }
    numbered_df = repartition_across_cores(
        pin(with_random_row_number(df.selectExpr(LABEL_COLUMN, *PREDICTORS)))
    )
    row_count = df.count()
    # Row numbers are assigned randomly, so any contiguous range is a random sample of exactly that size.
    runs = (
        scenario._asdict()
        | {
            "seed": seed,
            "outlier_rows": max(row_count * scenario.outlier_percent // 100, 1),
            "outlier_start": random.Random(seed).randrange(max(row_count, 1)),
            "outliers_only": sparse and scenario.only_inflates,
            "sign": sign,
        }
        for scenario in scenarios
        for seed in (seeds[:1] if sparse and not scenario.is_random else seeds)
        for sign in ((1, -1) if sparse and scenario.only_inflates else (1,))
    )

    def is_in_run(run: Column) -> Column:
        return ~run.outliers_only | (
            F.pmod(F.col("posicion") - run.outlier_start, F.lit(row_count))
            < run.outlier_rows
        )

    multiplier_sql = f"if(sign > 0 AND pmod(posicion - outlier_start, {row_count}L) < outlier_rows, outlier_factor, 1)"

    def perturb_sql(name: str) -> str:
        value_sql = f"({name} * {multiplier_sql})" if name in AMOUNT_COLUMNS else name
        noisy_sql = (
            _inject_noise_sql(value_sql, continuous_stats[name])
            if name in continuous_stats
            else value_sql
        )
        return (
            f"{_inject_nulls_sql(noisy_sql, name, name in continuous_stats)} AS {name}"
        )

    # Spark rewrites rows this wide after every projection, so apply all perturbations in a single one.
    return explode_variants(numbered_df, runs, _RUN_SCHEMA, is_in_run).selectExpr(
        "escenario",
        "seed",
        "posicion",
        LABEL_COLUMN,
        *map(perturb_sql, PREDICTORS),
        *(["sign"] if sparse else []),
    )


def compute_perturbed_confusion(
    model: Classifier,
    df: DataFrame,
    baseline_confusion_df: DataFrame,
    scenarios: Sequence[Scenario] = SCENARIOS,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Compute confusion counts over the pinned ``df`` per ``escenario`` and ``seed``.

    ``baseline_confusion_df`` holds the counts for the unperturbed rows. Each prediction depends only on its own row,
    so duplicate copies are counted without being rescored.
    """
    class_cols = ("actual_class", "predicted_class")
    scored_df = model.score(
        apply_perturbations(df, scenarios, seeds, sparse=True).withColumnRenamed(
            "seed", "made_with"
        )
    )
    counts_df = summarise(
        scored_df, "escenario", "made_with", *class_cols, n="sum(sign)"
    )
    seed_mapping = (
        (s.escenario, seed, seed if s.is_random else seeds[0])
        for s in scenarios
        for seed in seeds
    )
    runs_df = create_small_table(
        df.sparkSession, seed_mapping, "escenario string, seed int, made_with int"
    )
    outlier_runs = (
        {"escenario": s.escenario, "seed": seed}
        for s in scenarios
        if s.only_inflates
        for seed in seeds
    )
    partial_counts_df = union_by_name(
        counts_df.join(F.broadcast(runs_df), ["escenario", "made_with"]),
        explode_variants(
            baseline_confusion_df, outlier_runs, "escenario string, seed int"
        ),
    )
    return summarise(
        partial_counts_df, "escenario", "seed", *class_cols, n="sum(n)"
    ).filter("n > 0")


def _random_draw_sql(name: str, stream: int) -> str:
    return deterministic_uniform_sql(
        "xxhash64(posicion, seed)", 3 * PREDICTORS.index(name) + stream
    )


def _inject_nulls_sql(value_sql: str, name: str, is_continuous: bool) -> str:
    rate_cols = [
        f"missing_{group}"
        for group, members in FEATURE_GROUPS.items()
        if name in members
    ]
    rate = " + ".join(
        [*rate_cols, "missing_continuous"] if is_continuous else rate_cols
    )
    return (
        f"if({rate} > 0 AND {_random_draw_sql(name, 0)} < {rate}, NULL, {value_sql})"
        if rate
        else value_sql
    )


def _inject_noise_sql(value_sql: str, stats: Row) -> str:
    name = stats.variable
    gaussian_sql = f"sqrt(-2 * ln({_random_draw_sql(name, 1)})) * cos(2 * pi() * {_random_draw_sql(name, 2)})"
    noisy_sql = f"{value_sql} + noise * {stats.deviation}D * {gaussian_sql}"
    if stats.low >= 0:
        noisy_sql = (
            f"greatest({noisy_sql}, 0)"
            if stats.high > 1
            else f"least(greatest({noisy_sql}, 0), 1)"
        )
    return f"if(noise > 0 AND {name} IS NOT NULL, {noisy_sql}, {value_sql})"
