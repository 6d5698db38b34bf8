"""Range joins, as-of joins and aggregations over date spans, without cross-joining spans and days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.operators.frames import union_by_name
from dunlin.operators.ordered import ScanStep, cumulative_frame

PERIOD_DAYS = 32
MAX_PERIODS = 64
_OVERFLOW_PERIOD = 2**31
_DECIMAL_AMOUNT_SQL = "CAST(amount AS decimal(38, 10)) AS amount"


def period_of(date_col: str) -> Column:
    """Return the index of the ``PERIOD_DAYS``-day period that contains the date."""
    return F.floor(F.unix_date(date_col) / PERIOD_DAYS)


def periods_of_span(start_col: str, end_col: str) -> Column:
    """Return the periods that a span covers, or only the overflow period if there are more than ``MAX_PERIODS``."""
    is_short = period_of(end_col) - period_of(start_col) < MAX_PERIODS
    return F.when(
        is_short, F.sequence(period_of(start_col), period_of(end_col))
    ).otherwise(F.array(F.lit(_OVERFLOW_PERIOD)))


def periods_of_day(date_col: str) -> Column:
    """Return the date's period and the overflow period, which together match each containing span exactly once."""
    return F.array(period_of(date_col), F.lit(_OVERFLOW_PERIOD))


def join_days_to_spans(
    days: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range-join each distinct key and day to the spans of that key that contain the day, both bounds inclusive.

    Dates are binned into periods that become part of the join key, so a day is compared only with nearby spans and a
    skewed key is spread across tasks.
    """
    binned_spans = spans.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_period", F.explode(periods_of_span(start_col, end_col))
    )
    binned_days = days.withColumn("_period", F.explode(periods_of_day(date_col)))
    joined = binned_days.join(binned_spans, [*keys, "_period"])
    return joined.filter(
        F.col(date_col).between(F.col(start_col), F.col(end_col))
    ).drop("_period")


def state_as_of(
    queries: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    scan_step: ScanStep,
    same_day: bool = True,
) -> DataFrame:
    """Add to each query row the state that ``scan_step`` computes from its key's facts as of the query date.

    Facts on the query date are included only if ``same_day`` is true. Both inputs must already be aggregated by day,
    so that the size of a window partition is bounded by the number of days, even for skewed keys.
    """
    combined = union_by_name(
        queries.withColumn("_is_ask", F.lit(True)),
        facts.withColumn("_is_ask", F.lit(False)),
    )
    window = Window.partitionBy(*keys).orderBy(
        date_col, F.asc("_is_ask") if same_day else F.desc("_is_ask")
    )
    return scan_step(combined, window).filter("_is_ask").drop("_is_ask")


def trim_overlaps(spans: DataFrame, key: str) -> DataFrame:
    """Trim each key's ``[start, stop)`` spans so that they cover the same days without overlapping."""
    deduplicated = spans.groupBy(key, "start").agg(F.max("stop").alias("stop"))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return deduplicated.withColumn(
        "start", F.greatest("start", F.max("stop").over(preceding_window))
    ).filter("start < stop")


def sum_spans_by_day(days: DataFrame, **measures: DataFrame) -> DataFrame:
    """For each distinct ``day`` in ``days``, sum each measure's ``amount`` over the spans that cover that day.

    A measure is a DataFrame of ``[start, stop)`` spans; a null ``stop`` is open-ended. Each span becomes a positive
    delta at its start and a negative one at its stop. Deltas are aggregated by day before the running total, so the
    window holds one row per day regardless of the number of spans. Amounts are summed as decimals so that opposite
    deltas cancel exactly.
    """
    deltas = [
        spans.filter("stop IS NULL OR start < stop").selectExpr(
            f"'{name}' AS measure",
            "stack(2, start, true, stop, false) AS (day, rises)",
            _DECIMAL_AMOUNT_SQL,
        )
        for name, spans in measures.items()
    ]
    requested_days = days.select(
        "day",
        F.explode(F.lit(list(measures))).alias("measure"),
        F.lit(True).alias("asked"),
    )
    daily_deltas = (
        union_by_name(*deltas, requested_days)
        .filter("day IS NOT NULL")
        .groupBy("measure", "day")
        .agg(
            F.sum(F.expr("if(rises, amount, -amount)")).alias("change"),
            F.max("asked").alias("asked"),
        )
    )
    running_total = F.sum("change").over(
        cumulative_frame(Window.partitionBy("measure").orderBy("day"))
    )
    daily_totals = daily_deltas.withColumn(
        "level", F.coalesce(running_total, F.lit(0))
    ).filter("asked")
    return daily_totals.groupBy("day").agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("level"))).alias(name)
            for name in measures
        )
    )
