"""Exact quantiles and ranks of columns too large for one task.

Spark's ``percentile`` collects every distinct value of a group in one task. This module counts equal values first,
range-partitions the counts into blocks, and sorts only the blocks that contain a requested position.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.common import to_sql_list
from dunlin.operators.frames import summarise, with_sql
from dunlin.operators.ordered import (
    BLOCK_COLUMN,
    RangeBlocks,
    Share,
    with_running_totals,
)
from dunlin.sources.workspace import pin

QUARTILES = {"q1": 25, "median": 50, "q3": 75}


class QuantilePosition(NamedTuple):
    """An index into sorted values: ``percent`` percent of the last index, rounded down, plus ``offset``."""

    percent: int
    offset: int = 0

    def sql(self) -> str:
        """Return the SQL expression for the zero-based index among ``total`` values."""
        return f"({self.percent} * (total - 1) div 100 + {self.offset})"

    def lies_in(self, block: Share) -> bool:
        """Return whether the position falls within the given block of its group."""
        return (
            0
            <= self.percent * (sum(block) - 1) // 100 + self.offset - block.before
            < block.inside
        )


def unpivot_numeric(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into one ``variable`` and ``value`` row per input row and column."""
    return _with_variable_names(_explode_values(rows, columns, keep), columns)


def value_counts(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), **conditions: str
) -> DataFrame:
    """Count (as ``n``) each ``value`` of each ``variable``, including nulls, grouped by ``keep``.

    If named SQL conditions are given, one count per condition replaces ``n``. The result is materialised.
    """
    return pin(compute_value_counts(rows, columns, keep, **conditions))


def compute_value_counts(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), **conditions: str
) -> DataFrame:
    """Compute ``value_counts`` without materialising the result, for callers that persist it themselves."""
    count_exprs = {name: f"count_if({name})" for name in conditions} or {
        "n": "count(*)"
    }
    unpivoted = _explode_values(
        rows,
        columns,
        [*keep, *(f"{condition} AS {name}" for name, condition in conditions.items())],
    )
    return _with_variable_names(
        summarise(unpivoted, *keep, "variable", "value", **count_exprs), columns
    )


def exact_quantiles(
    counts: DataFrame,
    percentiles: Mapping[str, int],
    keys: Sequence[str] = ("variable",),
) -> DataFrame:
    """Compute the named percentiles from value counts, returning one row per group with non-null values.

    Percentile ``p`` lies at position ``p / 100 * (n - 1)`` of the sorted values, linearly interpolated. Positions use
    integer arithmetic, so one that falls on a value returns exactly that value.
    """
    positions, interpolation_exprs = {}, {}
    for name, percent in percentiles.items():
        lower_col = f"{name}_below"
        upper_col = f"{name}_above"
        positions |= {
            lower_col: QuantilePosition(percent),
            upper_col: QuantilePosition(percent, 1),
        }
        interpolation_exprs[name] = (
            f"{lower_col} + coalesce({upper_col} - {lower_col}, 0) * (mod({percent} * (total - 1), 100) / 100)"
        )
    return with_sql(
        values_at_positions(counts, positions, keys), **interpolation_exprs
    ).select(*keys, *percentiles)


def values_at_positions(
    counts: DataFrame,
    positions: Mapping[str, QuantilePosition],
    keys: Sequence[str] = ("variable",),
) -> DataFrame:
    """Return each group's non-null count (``total``) and the value at each named position, or null if out of range."""
    non_null_counts = counts.filter("value IS NOT NULL")
    blocks = RangeBlocks(non_null_counts, keys, ["value"])
    bucketed = blocks.place(non_null_counts)
    block_shares = blocks.shares(bucketed, {"n": F.col("n")})["n"]
    required_blocks = [
        block
        for block, share in enumerate(block_shares)
        if any(pos.lies_in(share) for pos in positions.values())
    ]
    running_total, total = blocks.accumulate(F.col("n"), block_shares)
    ranked = bucketed.filter(
        f"{BLOCK_COLUMN} IN {to_sql_list([0, *required_blocks])}"
    ).withColumns({"through": running_total, "total": total})
    value_exprs = {
        name: f"max(value) FILTER (WHERE {position.sql()} >= through - n AND {position.sql()} < through)"
        for name, position in positions.items()
    }
    return summarise(ranked, *keys, "total", **value_exprs)


def with_percentile_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's ascending rank within its group, divided by the group size. Ties get their average rank."""
    counts = pin(rows.groupBy(*keys, value_col).agg(F.count("*").alias("ties")))
    ranked = with_running_totals(counts, keys, [value_col], through=F.col("ties"))
    rank = (F.col("through") - (F.col("ties") - 1) / 2) / F.col("through_total")
    # Join on a struct for null-safe equality, so null values also get a rank.
    join_key = F.struct(*keys, value_col)
    return (
        rows.withColumn("_tie", join_key)
        .join(ranked.select(join_key.alias("_tie"), rank.alias(output_col)), "_tie")
        .drop("_tie")
    )


def _explode_values(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    values = ", ".join(f"double({column})" for column in columns)
    return rows.selectExpr(
        *keep,
        f"posexplode(CAST(array({values}) AS array<double>)) AS (variable, value)",
    )


def _with_variable_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = ", ".join(f"'{column}'" for column in columns)
    return df.withColumn(
        "variable", F.expr(f"CAST(array({names}) AS array<string>)[variable]")
    )
