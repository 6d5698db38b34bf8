"""Convert predictors to model inputs: imputation, log transforms, robust scaling and one-hot encoding.

Spark ML's Imputer and RobustScaler use approximate quantiles, and the scaler zeroes out a column whose interquartile
range is 0. The statistics are therefore computed exactly and applied as plain column expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dunlin.errors import DataQualityError
from dunlin.features.predictors import (
    LAST_RESULT_COLUMN,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)
from dunlin.operators.frames import summarise, run_concurrently
from dunlin.operators.quantiles import (
    QuantilePosition,
    value_counts,
    values_at_positions,
)
from dunlin.sources.tables import require_columns

# Long-tailed predictors that are log-transformed.
LOG_SCALED_COLUMNS = (
    "monto",
    "monto_promedio_hist",
    "ratio_monto",
    "mora_promedio_hist",
    "mora_ultimo_tramo",
    "num_gestiones_factura",
    "dias_hasta_vence_pos",
    "dias_mora_observable",
    "num_no_contesta_cons",
    "num_promesas_rotas",
    "promesas_total",
    "dias_transcurridos_corte",
)

# There are nine result codes. Cardinality this high indicates the wrong data, and each value would be a model input.
MAX_CATEGORIES = 500


@dataclass(frozen=True)
class Scaling:
    """Fitted imputation and scaling parameters for one numeric predictor."""

    variable: str
    rol: str
    relleno: float
    centro: float
    escala: float
    constante: bool

    def sql(self) -> str:
        """Return the SQL expression that imputes, transforms and scales the predictor."""
        value_sql = f"coalesce(double({self.variable}), {self.relleno}D)"
        if self.rol == "log1p":
            # The outer coalesce marks the result as non-nullable, which keeps Spark's generated code small.
            value_sql = f"coalesce(log1p(greatest({value_sql}, 0D)), 0D)"
        return (
            value_sql
            if self.rol == "binary"
            else f"({value_sql} - {self.centro}D) * {1 / self.escala}D"
        )


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing parameters fitted on the training data and used to transform any other data."""

    scalings: tuple[Scaling, ...]
    categories: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_categories: int = MAX_CATEGORIES,
        counts: DataFrame | None = None,
    ) -> "Preprocessing":
        """Fit on pinned training data. Raise if the last result has more than ``max_categories`` distinct values.

        Pass ``counts`` to reuse precomputed ``value_counts`` of the numeric predictors.
        """
        steps = lambda: _fit_scalings(train_df, counts), lambda: _fit_categories(
            train_df, max_categories
        )
        return cls(*run_concurrently(train_df.sparkSession, *steps))

    @classmethod
    def from_document(cls, document: dict) -> "Preprocessing":
        """Deserialize from the output of ``dataclasses.asdict``."""
        return cls(
            tuple(Scaling(**scaling) for scaling in document["scalings"]),
            tuple(document["categories"]),
        )

    def inputs(self) -> dict[str, str]:
        """Return the SQL for each model input: non-constant predictors, then one indicator per fitted category."""
        scaled = {
            scaling.variable: scaling.sql()
            for scaling in self.scalings
            if not scaling.constante
        }
        return scaled | {
            category: f"double({LAST_RESULT_COLUMN} <=> '{category}')"
            for category in self.categories
        }

    def vector(self) -> Column:
        """Return the model inputs as a single array column."""
        return F.expr(f"array({', '.join(self.inputs().values())})")

    def transform(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols`` followed by the model inputs."""
        require_columns(df, PREDICTORS, "preprocessing")
        return df.selectExpr(
            *passthrough_cols,
            *(f"{sql} AS `{name}`" for name, sql in self.inputs().items()),
        )


def _fit_categories(train_df: DataFrame, max_categories: int) -> tuple[str, ...]:
    distinct_rows = (
        train_df.select(LAST_RESULT_COLUMN).dropna().distinct().head(max_categories + 1)
    )
    if len(distinct_rows) > max_categories:
        raise DataQualityError(
            f"{LAST_RESULT_COLUMN} has more than {max_categories} values"
        )
    return tuple(sorted(category for (category,) in distinct_rows))


def _fit_scalings(train_df: DataFrame, counts: DataFrame | None) -> tuple[Scaling, ...]:
    counts = value_counts(train_df, NUMERIC_PREDICTORS) if counts is None else counts
    (row_count,) = counts.selectExpr(
        f"nvl(sum(n), 0) DIV {len(NUMERIC_PREDICTORS)}"
    ).first()
    quartile_ranks = [(row_count - 1) * quartile / 4 for quartile in (1, 2, 3)]
    positions = {"middle": QuantilePosition(50), "past_middle": QuantilePosition(50, 1)}
    for rank in {
        round_fn(quartile_rank)
        for quartile_rank in quartile_ranks
        for round_fn in (math.floor, math.ceil)
    }:
        positions |= {
            f"from_start_{rank}": QuantilePosition(0, rank),
            f"from_end_{rank}": QuantilePosition(100, rank + 1 - row_count),
        }
    flags_df = summarise(
        counts,
        "variable",
        constante="count(value) <= 1",
        is_numeric="bool_or(value NOT IN (0, 1))",
    )
    stats = {
        row.variable: row
        for row in flags_df.join(
            values_at_positions(counts, positions), "variable", "left"
        ).collect()
    }
    return tuple(
        _build_scaling(stats[name], quartile_ranks) for name in NUMERIC_PREDICTORS
    )


def _build_scaling(stats: Row, quartile_ranks: Sequence[float]) -> Scaling:
    role = (
        "log1p"
        if stats.variable in LOG_SCALED_COLUMNS
        else "numeric" if stats.is_numeric else "binary"
    )
    if role == "binary" or not stats.total:
        # For a binary column the lower median equals the mode, with ties resolved to 0.
        return Scaling(
            stats.variable, role, stats.middle or 0.0, 0.0, 1.0, stats.constante
        )
    median = stats.middle if stats.total % 2 else (stats.middle + stats.past_middle) / 2

    def get_transformed_value(rank: int) -> float:
        """Return the transformed value at ``rank`` after median imputation.

        Imputed values sort into the middle, so lower values keep their rank from the start, higher ones from the end.
        """
        low = stats[f"from_start_{rank}"]
        high = stats[f"from_end_{rank}"]
        value = (
            low
            if low is not None and low < median
            else high if high is not None and high > median else median
        )
        return math.log1p(max(value, 0)) if role == "log1p" else value

    def interpolate_quantile(rank: float) -> float:
        lower = get_transformed_value(math.floor(rank))
        upper = get_transformed_value(math.ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    q1, q2, q3 = map(interpolate_quantile, quartile_ranks)
    return Scaling(stats.variable, role, median, q2, q3 - q1 or 1.0, stats.constante)
