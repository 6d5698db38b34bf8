"""Train/test splits of snapshots, grouped by invoice so that no invoice leaks into both sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.defaults import SEED
from dunlin.errors import DataQualityError
from dunlin.functions.cutoff import has_valid_class
from dunlin.operators.frames import (
    explode_labels,
    join_lookup,
    union_by_name,
    summarise,
    with_sql,
)
from dunlin.operators.ordered import with_row_number
from dunlin.operators.quantiles import exact_quantiles, value_counts
from dunlin.sources.workspace import pin

TEST_PERCENT = 20
PAST_PERCENT = 70

# Split assignments up to this size get no join hint, which would stop Spark from broadcasting them.
_SMALL_SPLIT_ROWS = 100_000

# Conditions that flag a mismatch between the stored train/test assignments and the feature table.
_SPLIT_CHECKS = {
    "compartida": "as_train > 0 AND as_test > 0",
    "repetida": "as_train > 1 OR as_test > 1",
    "extra": "n_filas = 0",
    "sin_asignar": "n_listas = 0",
}


def shuffle_within_class(snapshots: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the invoices with a valid class, each with its ``posicion`` in a seeded shuffle of that class.

    An invoice's class comes from its first snapshot. Invoices are ordered by a hash of the ID, so the order does not
    depend on partitioning, and taking the same leading fraction of each class gives an exactly stratified sample.
    """
    invoices = summarise(
        snapshots.filter(has_valid_class()),
        "factura_id",
        first_class="min(struct(num_corte, target_mora)).target_mora",
        n_filas="count(*)",
    ).withColumnRenamed("first_class", "target_mora")
    return with_row_number(
        pin(invoices),
        [F.xxhash64(F.lit(seed), "factura_id"), "factura_id"],
        ["target_mora"],
    )


def split_cutoff(percent: int, total: Column | None = None) -> Column:
    """Return the number of invoices that make up ``percent`` of ``total``, which defaults to the class size."""
    return F.round(
        (F.col("posicion_total") if total is None else total) * percent / 100
    )


def stratified_split(
    snapshots: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Assign each invoice to ``train`` or ``test``, matching ``test_percent`` in every class to within one invoice."""
    split_label = F.when(
        F.col("posicion") <= split_cutoff(test_percent), "test"
    ).otherwise("train")
    return shuffle_within_class(snapshots, seed).select(
        "factura_id", "target_mora", split_label.alias("conjunto"), "n_filas"
    )


def with_split(snapshots: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the split (``conjunto``), keeping only rows with a valid class whose invoice is in exactly one split."""
    membership = summarise(
        assignments,
        "factura_id",
        train="bool_or(conjunto = 'train')",
        test="bool_or(conjunto = 'test')",
    )
    invoice_splits = membership.filter("train != test").selectExpr(
        "factura_id", "if(train, 'train', 'test') AS conjunto"
    )
    if assignments.count() > _SMALL_SPLIT_ROWS:
        # A shuffle hash join built on the narrow side avoids sorting the wide snapshots, which would spill.
        invoice_splits = invoice_splits.hint("shuffle_hash")
    return join_lookup(
        snapshots.filter(has_valid_class()), invoice_splits, "factura_id", how="inner"
    )


def find_split_violations(snapshots: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per invoice and failed split check. The result is empty for a valid split."""
    occurrences = union_by_name(
        assignments.selectExpr("factura_id", "conjunto", "true AS listed"),
        snapshots.select("factura_id"),
    )
    counts = summarise(
        occurrences,
        "factura_id",
        as_train="count_if(conjunto = 'train')",
        as_test="count_if(conjunto = 'test')",
        n_listas="count(listed)",
        n_filas="count_if(listed IS NULL)",
    )
    return explode_labels(counts, "problema", _SPLIT_CHECKS).select(
        "factura_id", "problema", "n_listas", "n_filas"
    )


def require_valid_split(snapshots: DataFrame, assignments: DataFrame) -> None:
    """Raise ``DataQualityError`` unless every invoice with a valid class, and no other, is assigned exactly once."""
    if violation := find_split_violations(
        snapshots.filter(has_valid_class()), assignments
    ).first():
        raise DataQualityError(
            f"The split is unsound: invoice {violation.factura_id} is {violation.problema}"
        )


def split_by_time(snapshots: DataFrame, past_percent: int = PAST_PERCENT) -> DataFrame:
    """Label each dated invoice ``pasado`` or ``futuro``, split at the ``past_percent`` percentile of last snapshot dates."""
    per_invoice = summarise(
        snapshots,
        "factura_id",
        primer_corte="min(fecha_corte)",
        ultimo_corte="max(fecha_corte)",
        n_filas="count(*)",
    )
    invoices = pin(per_invoice.filter("ultimo_corte IS NOT NULL"))
    day_counts = value_counts(
        with_sql(invoices, day="unix_date(ultimo_corte)"), ["day"]
    )
    threshold = exact_quantiles(day_counts, {"day": past_percent}).selectExpr(
        "date_from_unix_date(int(floor(max(day))))"
    )
    return invoices.withColumn(
        "umbral", F.lit(threshold.first()[0]).cast("date")
    ).selectExpr(
        "factura_id",
        "primer_corte",
        "ultimo_corte",
        "umbral",
        "if(ultimo_corte <= umbral, 'pasado', 'futuro') AS periodo",
        "n_filas",
    )
