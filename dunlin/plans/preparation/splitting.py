"""Split invoices into training and test sets and report the class balance of each."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.catalogs import CLASSES
from dunlin.defaults import SEED
from dunlin.models.training import TRAIN, labelled_rows
from dunlin.operators.frames import create_small_table, summarise
from dunlin.operators.splits import (
    TEST_PERCENT,
    require_valid_split,
    split_by_time,
    stratified_split,
)
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table


def stratified_invoice_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Split invoices into train and test sets, stratified by class, then validate and publish the assignments."""
    snapshots = read_table(spark, data_dir, "features_ml")
    with Store(spark, output_dir).release() as release:
        release.replace(
            division_facturas=stratified_split(snapshots, test_percent, seed)
        )
        split_df = release.read("division_facturas")
        require_valid_split(snapshots, split_df)
    return split_df


def temporal_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split invoices into past and future periods by their last snapshot date, and publish a summary per period."""
    periods = split_by_time(read_table(spark, data_dir, "features_ml"))
    overlap_count_df = summarise(
        periods, "factura_id", both="min(periodo) != max(periodo)"
    ).selectExpr("count_if(both)")
    summary = summarise(
        periods,
        "periodo",
        facturas="count(*)",
        filas="sum(n_filas)",
        fecha_min="min(primer_corte)",
        ultimo_corte_min="min(ultimo_corte)",
        fecha_max="max(ultimo_corte)",
    )
    Store(spark, output_dir).publish(
        temporal_split_summary=summary.withColumn(
            "facturas_en_ambos", overlap_count_df.scalar()
        )
    )
    return periods.drop("primer_corte")


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and invoice counts per split and class, with balanced class weights for the training set."""
    class_counts = summarise(
        labelled_rows(spark, data_dir),
        "conjunto",
        "target_mora",
        filas="count(*)",
        facturas="count(DISTINCT factura_id)",
    )
    combinations = ((split, label) for split in ("train", "test") for label in CLASSES)
    combinations_df = create_small_table(
        spark, combinations, "conjunto string, target_mora string"
    )
    split_window = "OVER (PARTITION BY conjunto)"
    return (
        combinations_df.join(class_counts, combinations_df.columns, "left")
        .fillna(0)
        .selectExpr(
            "conjunto",
            "target_mora",
            "filas",
            f"try_divide(100D * filas, sum(filas) {split_window}) AS porcentaje_filas",
            "facturas",
            f"if({TRAIN}, try_divide(sum(filas) {split_window}, filas * count_if(filas > 0) {split_window}), NULL) AS peso",
        )
    )
