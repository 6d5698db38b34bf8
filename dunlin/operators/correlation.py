"""Pearson correlation of every pair of columns, using the rows where both are non-null (pairwise deletion).

Hundreds of ``corr`` aggregates would be evaluated one by one for every row, and Spark ML's correlation matrix cannot
skip nulls pairwise. Instead, each Arrow batch is reduced with a few matrix products, and Spark merges the moments.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.operators.arrays import register_pickle_by_value, to_matrix
from dunlin.operators.frames import create_small_table, summarise, with_sql

_PARTIAL_MOMENTS_SCHEMA = (
    "pair bigint, n bigint, product double, "
    "mean_1 double, square_1 double, low_1 double, high_1 double, "
    "mean_2 double, square_2 double, low_2 double, high_2 double"
)

# Square matrices keyed by statistic. Entry (i, j) describes column i over the rows where i and j are both non-null.
Moments = dict[str, np.ndarray]


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``corr`` per pair ``var1`` < ``var2``; ``corr`` is null if either is constant on shared rows."""
    columns = sorted(columns)
    vectors = df.selectExpr(
        f"array({', '.join(f'double({name})' for name in columns)}) AS vector"
    )
    pair_window = "OVER (PARTITION BY pair)"
    offsets = {
        f"offset_{side}": f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window}"
        for side in (1, 2)
    }
    pair_stats = summarise(
        with_sql(
            vectors.mapInArrow(
                _compute_partial_moments, _PARTIAL_MOMENTS_SCHEMA
            ).filter("n > 0"),
            **offsets,
        ),
        "pair",
        shared="sum(n)",
        covariance="sum(product + n * offset_1 * offset_2)",
        spread="sqrt(sum(square_1 + n * offset_1 * offset_1)) * sqrt(sum(square_2 + n * offset_2 * offset_2))",
        varies="min(low_1) < max(high_1) AND min(low_2) < max(high_2)",
    )
    pair_rows = ((index, *pair) for index, pair in enumerate(combinations(columns, 2)))
    pairs = create_small_table(
        df.sparkSession, pair_rows, "pair bigint, var1 string, var2 string"
    )
    return pairs.join(pair_stats, "pair", "left").selectExpr(
        "var1",
        "var2",
        "coalesce(shared, 0) AS n",
        "if(varies AND spread > 0, greatest(-1, least(1, covariance / spread)), NULL) AS corr",
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (_compute_moments(to_matrix(batch["vector"])) for batch in batches)
    if (first := next(batch_moments, None)) is None:
        return
    total = reduce(_merge_moments, batch_moments, first)
    upper = np.triu_indices(len(total["n"]), 1)
    columns = {
        "pair": np.arange(len(upper[0])),
        "n": total["n"][upper].astype(np.int64),
        "product": total["product"][upper],
    }
    for side, indices in ((1, upper), (2, upper[::-1])):
        columns |= {
            f"{name}_{side}": total[name][indices]
            for name in ("mean", "square", "low", "high")
        }
    yield pa.record_batch(columns)


def _compute_moments(values: np.ndarray) -> Moments:
    not_null = ~np.isnan(values)
    shift = np.array(
        [
            np.median(column[mask]) if mask.any() else 0.0
            for column, mask in zip(values.T, not_null.T)
        ]
    )
    centred = np.where(not_null, values - shift, 0.0)
    indicators = not_null.astype(float)
    n = indicators.T @ indicators
    offset = centred.T @ indicators / np.maximum(n, 1)
    return {
        "n": n,
        "mean": offset + shift[:, None],
        "square": (centred**2).T @ indicators - n * offset**2,
        "product": centred.T @ centred - n * offset * offset.T,
        "low": _pairwise_extrema(np.fmin, values, not_null, np.inf),
        "high": _pairwise_extrema(np.fmax, values, not_null, -np.inf),
    }


def _pairwise_extrema(
    ufunc: np.ufunc, values: np.ndarray, not_null: np.ndarray, identity: float
) -> np.ndarray:
    is_complete = not_null.all(axis=1)
    complete_extrema = ufunc.reduce(values[is_complete], initial=identity)
    incomplete_rows = values[~is_complete]
    return np.column_stack(
        [
            ufunc(
                complete_extrema, ufunc.reduce(incomplete_rows[mask], initial=identity)
            )
            for mask in not_null[~is_complete].T
        ]
    )


def _merge_moments(left: Moments, right: Moments) -> Moments:
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    weight = right["n"] / np.maximum(n, 1)
    return {
        "n": n,
        "mean": left["mean"] + delta * weight,
        "square": left["square"] + right["square"] + delta**2 * left["n"] * weight,
        "product": left["product"]
        + right["product"]
        + delta * delta.T * left["n"] * weight,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }


register_pickle_by_value(__name__)
