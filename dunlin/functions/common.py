"""General-purpose expression helpers with no business logic."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def translate(column: Column, mapping: Mapping, default: Any = None) -> Column:
    """Map the values of ``column`` through a small static mapping."""
    return first_match(
        ((column == key, value) for key, value in mapping.items()), default
    )


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )


def concat_in_order(
    text: Column | str, order_by: Column | str, separator: str = " | "
) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order_by``. Intended for small groups."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))["text"],
        separator,
    )


def to_sql_list(values: Iterable[str | int]) -> str:
    """Format catalog values as a parenthesised list for a SQL ``IN`` clause."""
    return f"({', '.join(map(repr, values))})"


def contains_ignore_case(column: Column, substring: str) -> Column:
    """Check whether ``column`` contains the trimmed ``substring``, ignoring case. Wildcards match literally."""
    return F.lower(column).contains(F.lower(F.lit(substring.strip())))


def deterministic_uniform_sql(*seeds: str | int) -> str:
    """Return SQL for a pseudo-random number in the open interval (0, 1) that depends only on the given SQL values.

    Unlike ``rand``, the result is stable across task retries and changes in partitioning or row order.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, seeds))}), 12) + 0.5D) * {2.0**-52}D)"
