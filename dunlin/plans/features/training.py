"""Jobs that build the point-in-time training table and its feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.errors import DataQualityError
from dunlin.features.at_issue import compute_collection_history, compute_payment_history
from dunlin.features.snapshots import cut_states, feature_table, snapshot_cuts
from dunlin.operators.frames import run_concurrently
from dunlin.operators.profiling import null_counts, repeated_ids, shares
from dunlin.operators.spans import join_days_to_spans
from dunlin.sources.ledger import Ledger
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table, read_tables


def payment_history_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's payment history features for each invoice, as of its issue date."""
    return compute_payment_history(read_table(spark, data_dir, "facturas"))


def collection_history_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's contact rate and promise fulfilment features for each invoice, as of its issue date."""
    return compute_collection_history(
        *read_tables(spark, data_dir, "facturas", "gestiones", "promesas_pago")
    )


def invoice_cut_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's collection state at issue and at each contact. Same-day cutoffs have the same state."""
    invoices, contacts, promises = read_tables(
        spark, data_dir, "facturas", "gestiones", "promesas_pago"
    )
    return cut_states(
        snapshot_cuts(invoices, contacts), invoices, contacts, promises
    ).select(
        "factura_id",
        "num_corte",
        "fecha_corte",
        "num_gestiones_factura",
        "dias_desde_ultima_gestion",
        "ultimo_resultado_enc",
        "num_no_contesta_cons",
        "tiene_disputa_activa",
        "tiene_promesa_activa",
        "dias_desde_emision",
        "dias_hasta_vence",
    )


def feature_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table from the ledger: a snapshot of every invoice at issue and after each contact.

    Raises ``DataQualityError`` on duplicate ids, or on an active-promise flag with no matching open promise. Publishes
    ``features_ml`` with its class shares per cutoff, cutoff counts per invoice and null counts per column.
    """
    return publish_feature_table(Ledger.read(spark, data_dir), Store(spark, output_dir))


def publish_feature_table(
    ledger: Ledger, store: Store, keep: str = "true"
) -> DataFrame:
    """Validate the ledger, then write, audit and publish the snapshots that match the SQL predicate ``keep``."""
    _, snapshots = run_concurrently(
        store.spark, lambda: _require_unique_ids(ledger), lambda: feature_table(ledger)
    )
    with store.release() as release:
        release.replace(features_ml=snapshots.filter(keep))
        features = release.read("features_ml")
        release.replace(
            class_share_per_cut=shares(features, ["num_corte"], "target_mora"),
            cuts_per_invoice=_cuts_per_invoice(features),
            nulls_per_column=null_counts(features),
        )
        if unsupported_count := _find_unsupported_promise_flags(
            features, ledger.promises
        ).count():
            raise DataQualityError(
                f"{unsupported_count} cuts flag an active promise although none is open"
            )
    return features


def _cuts_per_invoice(snapshots: DataFrame) -> DataFrame:
    """Count invoices by their number of snapshots."""
    per_invoice = snapshots.groupBy("factura_id").agg(F.count("*").alias("n_cortes"))
    return per_invoice.groupBy("n_cortes").agg(F.count("*").alias("n_facturas"))


def _require_unique_ids(ledger: Ledger) -> None:
    if tables_with_duplicates := [
        row.tabla
        for row in repeated_ids(ledger.tables()).filter("evidencia > 0").collect()
    ]:
        raise DataQualityError(
            f"Ids are repeated in {', '.join(sorted(tables_with_duplicates))}"
        )


def _find_unsupported_promise_flags(
    features: DataFrame, promises: DataFrame
) -> DataFrame:
    flagged = (
        features.filter("tiene_promesa_activa = 1")
        .select("factura_id", "fecha_corte")
        .distinct()
    )
    active_spans = promises.groupBy("factura_id", "fecha_promesa").agg(
        F.date_sub(F.max("fecha_compromiso"), 1).alias("last")
    )
    matched = join_days_to_spans(
        flagged, active_spans, ["factura_id"], "fecha_corte", "fecha_promesa", "last"
    )
    return flagged.join(matched, flagged.columns, "left_anti")
