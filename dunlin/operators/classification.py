"""Classification metrics comparing ``predicted_class`` and class probabilities to ``actual_class``, grouped by ``by``.

All metrics except the AUC are derived from the confusion counts, so the scored rows are read once and reduced to
sixteen rows per group before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.catalogs import CLASS_TIE_ORDER, CLASSES, HIGH_RISK_CLASSES
from dunlin.functions.common import to_sql_list
from dunlin.functions.scores import PROBABILITY_COLUMN_BY_CLASS
from dunlin.operators.frames import union_by_name, summarise, with_sql
from dunlin.operators.ordered import with_running_totals
from dunlin.sources.workspace import pin

PREDICTION_COLUMN_CLASSES = {f"pred_{name.lstrip('+')}": name for name in CLASSES}
HEADLINE_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
)
FAIRNESS_ATTRIBUTES = ("sector", "tiene_garantia", "tiene_disputa_activa")
FAIRNESS_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "f1_macro",
    "worst_class_recall",
    "predicted_high_risk_rate",
)
MIN_GROUP_ROWS = 30


def confusion_counts(scored: DataFrame, *by: str) -> DataFrame:
    """Return the row count ``n`` for each observed pair of actual and predicted class."""
    return summarise(scored, *by, "actual_class", "predicted_class", n="count(*)")


def per_class_report(confusion: DataFrame, *by: str) -> DataFrame:
    """Return support, confusion matrix row, precision, recall and F1 for all four classes, with 0 where undefined."""
    return _compute_class_metrics(confusion, by).select(
        *by, "clase", "support", *PREDICTION_COLUMN_CLASSES, "precision", "recall", "f1"
    )


def with_averages(report: DataFrame, *by: str) -> DataFrame:
    """Append each group's macro and support-weighted averages to a per-class report."""
    metrics = ("precision", "recall", "f1")
    average_templates = {
        "macro avg": "avg({0})",
        "weighted avg": "sum({0} * support) / sum(support)",
    }
    averages = (
        summarise(
            report,
            *by,
            clase=f"'{name}'",
            total="sum(support)",
            **{m: template.format(m) for m in metrics},
        )
        for name, template in average_templates.items()
    )
    return union_by_name(
        report, *(average.withColumnRenamed("total", "support") for average in averages)
    )


def summary_metrics(confusion: DataFrame, *by: str) -> DataFrame:
    """Compute accuracy and related summary metrics from the confusion counts.

    Macro scores average over the classes that occur as actual or predicted; balanced accuracy uses only actual classes.
    """
    high_risk_filter = f"FILTER (WHERE clase IN {to_sql_list(HIGH_RISK_CLASSES)})"
    return summarise(
        _compute_class_metrics(confusion, by),
        *by,
        n="sum(support)",
        accuracy="sum(hits) / sum(support)",
        balanced_accuracy=_class_mean_sql("recall", "support > 0"),
        precision_macro=_class_mean_sql("precision"),
        recall_macro=_class_mean_sql("recall"),
        f1_macro=_class_mean_sql("f1"),
        recall_90="max(recall) FILTER (WHERE clase = '+90')",
        worst_class_recall="min(recall)",
        worst_recall_class="min(struct(recall, tie_order, clase)).clase",
        actual_high_risk_rate=f"sum(support) {high_risk_filter} / sum(support)",
        predicted_high_risk_rate=f"sum(predicted) {high_risk_filter} / sum(support)",
    )


def weighted_auc(scored: DataFrame, *by: str) -> DataFrame:
    """Compute the exact support-weighted one-vs-rest AUC, or null unless all four classes occur.

    Each positive row is credited with the negatives that have a lower probability, plus half of the tied ones. This is
    computed as a running total over the distinct probabilities, without binning.
    """
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in PROBABILITY_COLUMN_BY_CLASS.items()
    )
    unpivoted = scored.selectExpr(
        *by, "actual_class", f"stack({len(CLASSES)}, {stack_args}) AS (clase, p)"
    )
    score_counts = summarise(
        unpivoted,
        *by,
        "clase",
        "p",
        positive="count_if(actual_class = clase)",
        negative="count_if(actual_class != clase)",
    )
    per_class = summarise(
        with_running_totals(
            pin(score_counts), [*by, "clase"], ["p"], beaten=F.col("negative")
        ),
        *by,
        "clase",
        support="sum(positive)",
        wins="try_divide(sum(positive * (beaten - negative / 2)), sum(negative))",
    )
    return summarise(
        per_class,
        *by,
        auc_weighted=f"if(count_if(support > 0) = {len(CLASSES)}, sum(wins) / sum(support), NULL)",
    )


def group_fairness(scored: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute metrics per ``atributo`` and ``grupo``, excluding null values and groups below ``MIN_GROUP_ROWS``."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in attributes)
    unpivoted = scored.selectExpr(
        "actual_class",
        "predicted_class",
        f"stack({len(attributes)}, {stack_args}) AS (atributo, grupo)",
    )
    group_cols = ("atributo", "grupo")
    metrics = summary_metrics(
        confusion_counts(unpivoted.filter("grupo IS NOT NULL"), *group_cols),
        *group_cols,
    )
    return metrics.filter(F.col("n") >= MIN_GROUP_ROWS).drop(
        "precision_macro", "recall_macro", "recall_90"
    )


def max_fairness_gaps(fairness: DataFrame) -> DataFrame:
    """Return the highest and lowest group and their gap, per metric and per attribute with multiple groups."""
    gaps = summarise(
        fairness.unpivot(
            ["atributo", "grupo"], list(FAIRNESS_METRICS), "metrica", "valor"
        ),
        "atributo",
        "metrica",
        n_grupos="count(*)",
        grupo_max="min_by(grupo, struct(-valor, grupo))",
        valor_max="max(valor)",
        grupo_min="min_by(grupo, struct(valor, grupo))",
        valor_min="min(valor)",
        brecha="max(valor) - min(valor)",
    )
    return gaps.filter("n_grupos > 1")


def _class_mean_sql(metric: str, condition: str = "support + predicted > 0") -> str:
    """Build SQL for a mean over classes, summed in a fixed order so equal confusion counts give bit-identical means."""
    total = " + ".join(f"max(if(clase = '{name}', {metric}, 0))" for name in CLASSES)
    return f"({total}) / count_if({condition})"


def _compute_class_metrics(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    exploded = confusion.selectExpr(
        "*", f"posexplode(array{to_sql_list(CLASS_TIE_ORDER)}) AS (tie_order, clase)"
    )
    class_counts = summarise(
        exploded.repartition(*by) if by else exploded,
        *by,
        "tie_order",
        "clase",
        support="sum(if(actual_class = clase, n, 0))",
        predicted="sum(if(predicted_class = clase, n, 0))",
        hits="sum(if(actual_class = clase AND predicted_class = clase, n, 0))",
        **{
            column: f"sum(if(actual_class = clase AND predicted_class = '{name}', n, 0))"
            for column, name in PREDICTION_COLUMN_CLASSES.items()
        },
    )
    return with_sql(
        class_counts,
        precision="coalesce(try_divide(hits, predicted), 0)",
        recall="coalesce(try_divide(hits, support), 0)",
        f1="coalesce(try_divide(2 * hits, support + predicted), 0)",
    )
