"""Risk and priority scores derived from the four class probabilities, used to rank the work queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.catalogs import CLASS_TIE_ORDER, ON_TIME, RESULT_CODES
from dunlin.functions.common import first_match, translate

# Probability column for each class.
PROBABILITY_COLUMN_BY_CLASS = {
    "on_time": "prob_pago_plazo",
    "+30": "prob_atraso_leve",
    "+60": "prob_atraso_alto",
    "+90": "prob_atraso_critico",
}
PROBABILITY_COLUMNS = tuple(PROBABILITY_COLUMN_BY_CLASS.values())

# The weight of each late class in the priority score.
SEVERITY_WEIGHTS = {"+30": 0.4, "+60": 0.7, "+90": 1.0}

# Lower bounds of the top three priority bands, followed by the labels and urgency hints for all four.
PRIORITY_THRESHOLDS = (80, 60, 40)
PRIORITY_LEVELS = ("Critica", "Alta", "Media", "Baja")
PRIORITY_HINTS = (
    "Atender hoy",
    "Atender esta semana",
    "Atender si hay tiempo",
    "Solo vigilar",
)
UNSCORED = "sin_score"

# Multipliers applied to the late probabilities before the due date, keyed by the last contact result.
PRE_DUE_FACTORS = {"confirma_pago": 0.75, "promesa_de_pago": 0.85}

_LATE_PROBABILITY_COLUMNS = [
    PROBABILITY_COLUMN_BY_CLASS[name] for name in SEVERITY_WEIGHTS
]
_LATE_PROBABILITY_EXPR = " + ".join(_LATE_PROBABILITY_COLUMNS)


def with_scores(df: DataFrame) -> DataFrame:
    """Add the predicted class, confidence, summed risk probabilities and priority score.

    All are null when the class probabilities are null. The priority score is a ranking value, not a probability.
    """
    max_probability = f"greatest({', '.join(PROBABILITY_COLUMNS)})"
    when_clauses = " ".join(
        f"WHEN {PROBABILITY_COLUMN_BY_CLASS[name]} THEN '{name}'"
        for name in CLASS_TIE_ORDER
    )
    weighted_sum = " + ".join(
        f"{weight}D * {PROBABILITY_COLUMN_BY_CLASS[name]}"
        for name, weight in SEVERITY_WEIGHTS.items()
    )
    return df.selectExpr(
        "*",
        f"CASE {max_probability} {when_clauses} END AS predicted_class",
        f"{max_probability} AS confidence",
        f"{_LATE_PROBABILITY_EXPR} AS any_late_probability",
        "prob_atraso_alto + prob_atraso_critico AS high_risk_probability",
        f"round(100 * ({weighted_sum}), 2) AS priority_score_0_100",
    )


def priority_band(
    labels: Sequence[str] = PRIORITY_LEVELS, score_col: str = "priority_score_0_100"
) -> Column:
    """Bucket a 0-100 score into a priority band. ``labels`` names the four bands from highest to lowest."""
    score = F.col(score_col)
    upper_bands = [
        (score >= threshold, label)
        for threshold, label in zip(PRIORITY_THRESHOLDS, labels)
    ]
    return first_match([*upper_bands, (score.isNotNull(), labels[-1])], UNSCORED)


def priority_sort_key() -> Column:
    """Return an ascending sort key that puts the highest priority first; unscored invoices count as 0."""
    return 0.0 - F.coalesce("priority_score_0_100", F.lit(0.0))


def adjust_pre_due_probabilities(
    df: DataFrame, unadjusted_condition: str = "true"
) -> DataFrame:
    """Discount the late probabilities when the client confirmed or promised payment before the due date.

    The late probabilities are multiplied by a new ``factor`` column, and the removed probability mass moves to the
    on-time class. Rows that fail the SQL predicate ``unadjusted_condition`` were already adjusted and stay unchanged.
    """
    is_eligible = F.expr(
        f"{unadjusted_condition} AND coalesce(dias_mora_observable, 0) <= 0 AND tiene_disputa_activa = 0"
    )
    factor_by_code = {
        f"cod_{RESULT_CODES[result]}": factor
        for result, factor in PRE_DUE_FACTORS.items()
    }
    factor = F.when(
        is_eligible, translate(F.col("ultimo_resultado_enc"), factor_by_code, 1.0)
    ).otherwise(1.0)
    adjusted_columns = {
        name: F.expr(f"{name} * factor") for name in _LATE_PROBABILITY_COLUMNS
    }
    adjusted_columns[PROBABILITY_COLUMN_BY_CLASS[ON_TIME]] = F.expr(
        f"{PROBABILITY_COLUMN_BY_CLASS[ON_TIME]} + (1 - factor) * ({_LATE_PROBABILITY_EXPR})"
    )
    return df.withColumn("factor", factor).withColumns(adjusted_columns)
