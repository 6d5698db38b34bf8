"""Distributions and correlations of the numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import CLASSES
from dunlin.features.predictors import ID_COLUMNS, LABEL_COLUMN, NULL_BEFORE_CONTACT
from dunlin.functions.common import translate
from dunlin.operators.correlation import pairwise_correlations
from dunlin.operators.distributions import PERCENTILES, describe, histogram
from dunlin.operators.frames import create_small_table, summarise
from dunlin.operators.profiling import profile_columns
from dunlin.operators.quantiles import unpivot_numeric
from dunlin.plans.exploration.categories import class_shares
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table, read_tables
from dunlin.sources.workspace import pin

NUMERIC_COLUMNS = tuple(
    name for name, dtype in SCHEMAS["features_ml"].items() if dtype in ("int", "double")
)

# Columns included in the descriptive statistics, and columns checked for outliers.
SUMMARY_COLUMNS = (
    "monto",
    "condicion_dias",
    "antiguedad_meses",
    "num_facturas_prev",
    "mora_promedio_hist",
    "tasa_cumplimiento",
    "ratio_monto",
    "num_gestiones_factura",
    "dias_desde_emision",
    "dias_hasta_vence",
    "num_promesas_rotas",
    "tasa_cumpl_promesas",
    "promesas_total",
)
OUTLIER_COLUMNS = (
    "monto",
    "monto_promedio_hist",
    "ratio_monto",
    "mora_promedio_hist",
    "mora_ultimo_tramo",
    "tasa_cumplimiento",
    "num_facturas_prev",
    "moras_consecutivas",
    "num_gestiones_factura",
    "dias_desde_emision",
    "dias_hasta_vence",
    "tasa_contacto_cliente",
    "num_no_contesta_cons",
    "num_promesas_rotas",
    "tasa_cumpl_promesas",
    "promesas_total",
)

# Feature selection decisions as (columns, decision, reason). Unlisted columns are kept unchanged.
_COLUMN_DECISIONS = (
    ((LABEL_COLUMN,), "excluir", "Es la etiqueta"),
    (ID_COLUMNS, "excluir", "Solo identifica la fila"),
    (
        NULL_BEFORE_CONTACT,
        "mantener",
        "Nula antes de la primera gestion: codificar ese estado",
    ),
    (
        ("num_corte", "ratio_monto", "mora_ultimo_tramo", "promesas_total"),
        "revisar",
        "Puede repetir otra variable",
    ),
)
TOP_CORRELATIONS = 15
RANK_ACCURACY = 5000
DISTINCT_SKETCH_BITS = 14


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run exploratory data analysis on the feature table and return its descriptive statistics.

    Publishes the statistics with the class distributions, the outlier summary, the strongest label correlations and a
    feature selection decision for each column.
    """
    snapshots, invoices = read_tables(spark, data_dir, "features_ml", "facturas")
    with Store(spark, output_dir).release() as release:
        release.replace(
            class_distribution=class_shares(invoices, snapshots),
            label_correlations=_top_correlations(
                _compute_correlations(snapshots), with_label=True
            ),
            column_decisions=_build_column_decisions(snapshots),
        )
        column_stats = pin(
            describe(snapshots, list(dict.fromkeys(SUMMARY_COLUMNS + OUTLIER_COLUMNS)))
        )
        summary_stats = column_stats.filter(
            F.col("variable").isin(*SUMMARY_COLUMNS)
        ).select(
            "variable",
            "n",
            "media",
            "mediana",
            "desv_std",
            "minimo",
            *(name for name in PERCENTILES if name != "p50"),
            "maximo",
            "iqr",
            "media_vs_mediana",
        )
        release.replace(
            descriptive_statistics=summary_stats,
            outlier_summary=_summarise_outliers(column_stats),
        )
    return summary_stats


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the IQR fences and compute skewness. No rows are removed."""
    return _summarise_outliers(
        describe(read_table(spark, data_dir, "features_ml"), OUTLIER_COLUMNS)
    )


def feature_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for ``OUTLIER_COLUMNS``: min, max, whiskers, quartiles and outlier count."""
    return describe(
        read_table(spark, data_dir, "features_ml"), OUTLIER_COLUMNS
    ).selectExpr(
        "variable",
        "minimo",
        "bigote_inferior",
        "p25 AS q1",
        "mediana",
        "p75 AS q3",
        "bigote_superior",
        "maximo",
        "n_outliers",
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles (0.02% rank error) and distinct counts (about 1% error) with sketches in one scan."""
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTILES.values())
    approx_stats = summarise(
        unpivot_numeric(
            read_table(spark, data_dir, "features_ml"), NUMERIC_COLUMNS
        ).filter("value IS NOT NULL"),
        "variable",
        n="count(*)",
        minimo="min(value)",
        maximo="max(value)",
        quantiles=f"percentile_approx(value, array({fractions}), {RANK_ACCURACY})",
        unicos=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS}))",
    )
    variables = create_small_table(spark, zip(NUMERIC_COLUMNS), "variable string")
    return variables.join(approx_stats, "variable", "left").selectExpr(
        "variable",
        "coalesce(n, 0) AS n",
        "minimo",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
        "maximo",
        "coalesce(unicos, 0) AS unicos",
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate all numeric features and the ordinal label; publish the top label and predictor correlations."""
    correlations = pin(
        _compute_correlations(read_table(spark, data_dir, "features_ml"))
    )
    Store(spark, output_dir).publish(
        label_correlations=_top_correlations(correlations, with_label=True),
        predictor_correlations=_top_correlations(correlations, with_label=False),
    )
    return correlations


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Return an equal-width histogram of snapshot amounts."""
    return histogram(read_table(spark, data_dir, "features_ml"), "monto", bins)


def feature_column_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keep, review or exclude decision for each feature table column, with its null and distinct counts."""
    snapshots = read_table(spark, data_dir, "features_ml")
    return _build_column_decisions(snapshots).join(
        profile_columns(snapshots), "columna"
    )


def _compute_correlations(snapshots: DataFrame) -> DataFrame:
    ordinal_label = translate(
        F.col(LABEL_COLUMN), {name: rank for rank, name in enumerate(CLASSES)}
    )
    return pairwise_correlations(
        snapshots.withColumn("target_ord", ordinal_label),
        [*NUMERIC_COLUMNS, "target_ord"],
    )


def _top_correlations(correlations: DataFrame, with_label: bool) -> DataFrame:
    candidates = correlations.filter(
        f"('target_ord' IN (var1, var2)) = {with_label} AND corr IS NOT NULL"
    )
    return candidates.orderBy(F.abs("corr").desc(), "var1", "var2").limit(
        TOP_CORRELATIONS
    )


def _summarise_outliers(column_stats: DataFrame) -> DataFrame:
    return column_stats.filter(F.col("variable").isin(*OUTLIER_COLUMNS)).selectExpr(
        "variable",
        "p25 AS q1",
        "p75 AS q3",
        "limite_inferior",
        "limite_superior",
        "n_outliers",
        "pct_outliers",
        "asimetria",
    )


def _build_column_decisions(snapshots: DataFrame) -> DataFrame:
    overrides = {
        name: (decision, reason)
        for names, decision, reason in _COLUMN_DECISIONS
        for name in names
    }
    rows = (
        (name, *overrides.get(name, ("mantener", "Numerica y conocida al corte")))
        for name in snapshots.columns
    )
    return create_small_table(
        snapshots.sparkSession, rows, "columna string, decision string, motivo string"
    )
