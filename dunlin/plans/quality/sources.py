"""Data quality audits for the raw ledger and feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import CONTACT_RESULTS, NO_CONTACT_RESULTS, PROMISE_RESULT
from dunlin.functions.common import to_sql_list
from dunlin.functions.cutoff import classify_days_late
from dunlin.operators.frames import explode_labels, union_by_name, summarise, with_sql
from dunlin.operators.ordered import RangeBlocks
from dunlin.operators.profiling import (
    checklist,
    duplicate_rows,
    offenders,
    profile_columns,
    repeated_ids,
    table_sizes,
)
from dunlin.sources.schemas import LEDGER_IDS
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table, read_tables

SOURCE_TABLES = (*LEDGER_IDS, "features_ml")

# Maps a contact result to the channels that cannot produce it.
IMPOSSIBLE_CHANNELS = {
    "numero_invalido": ("visita", "carta_notarial", "email"),
    "cliente_ausente": ("whatsapp", "email"),
}


def source_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the source tables for duplicates, orphaned foreign keys, out-of-order dates and inconsistent labels.

    Publishes the check results, the duplicate IDs and the size of each table.
    """
    tables = dict(zip(SOURCE_TABLES, read_tables(spark, data_dir, *SOURCE_TABLES)))
    clients, invoices, contacts, promises, snapshots = tables.values()
    invoice_dates = invoices.select("factura_id", "fecha_emision", "fecha_pago_real")
    label_consistency = summarise(
        snapshots, "factura_id", differ="min(target_mora) != max(target_mora)"
    )
    checks = checklist(
        *(duplicate_rows(df, f"{name}_duplicate_rows") for name, df in tables.items()),
        offenders(
            _with_parent_flag(invoices, clients, "cliente_id").withColumn(
                "implied", classify_days_late("dias_mora_real")
            ),
            factura_cliente_fk_missing="has_parent IS NULL",
            fact_venc_before_emision="fecha_vencimiento < fecha_emision",
            fact_pago_before_emision="fecha_pago_real < fecha_emision",
            target_mismatch="target_mora != implied",
        ),
        offenders(
            contacts.join(invoice_dates, "factura_id", "left"),
            gestion_factura_fk_missing="fecha_emision IS NULL",
            gest_before_emision="fecha_gestion < fecha_emision",
            gest_after_pago="fecha_gestion > fecha_pago_real",
            bad_result_when_contact=f"contacto_exitoso AND resultado NOT IN {to_sql_list(CONTACT_RESULTS)}",
            bad_result_when_no_contact=f"NOT contacto_exitoso AND resultado NOT IN {to_sql_list(NO_CONTACT_RESULTS)}",
        ),
        offenders(
            _with_parent_flag(promises, contacts, "gestion_id").join(
                invoice_dates, "factura_id", "left"
            ),
            promesa_gestion_fk_missing="has_parent IS NULL",
            promesa_factura_fk_missing="fecha_emision IS NULL",
        ),
        offenders(label_consistency, target_no_unico="differ"),
    )
    store = Store(spark, output_dir).publish(
        source_checklist=checks,
        repeated_ids=repeated_ids({name: tables[name] for name in LEDGER_IDS}),
        table_sizes=table_sizes(tables),
    )
    return store.read("source_checklist")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of every column in the source tables."""
    tables = zip(SOURCE_TABLES, read_tables(spark, data_dir, *SOURCE_TABLES))
    return union_by_name(
        *(
            profile_columns(df).select(F.lit(name).alias("tabla"), "*")
            for name, df in tables
        )
    )


def collection_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts and promises that violate the collection rules, one row per violation.

    Rules that depend on the invoice are skipped for records with no matching invoice.
    """
    invoices, contacts, promises = read_tables(
        spark, data_dir, "facturas", "gestiones", "promesas_pago"
    )
    invoice_dates = invoices.selectExpr(
        "factura_id", "fecha_vencimiento", "fecha_pago_real", "true AS invoice_known"
    )
    contact_rules = {
        "days_late": """invoice_known
            AND dias_mora_en_gestion != greatest(datediff(fecha_gestion, fecha_vencimiento), 0)""",
        "channel_result": " OR ".join(
            f"(resultado = '{result}' AND canal IN {to_sql_list(channels)})"
            for result, channels in IMPOSSIBLE_CHANNELS.items()
        ),
        "reason": """motivo_no_pago IS NOT NULL AND (
            NOT contacto_exitoso OR resultado IN ('pagado', 'confirma_pago') OR fecha_gestion <= fecha_vencimiento)""",
    }
    promise_rules = {
        "origin": f"resultado IS DISTINCT FROM '{PROMISE_RESULT}'",
        "promise_date": "fecha_promesa != fecha_gestion",
        "commitment": "fecha_compromiso <= fecha_promesa",
        "kept_flag": "invoice_known AND se_cumplio != ((fecha_pago_real <= fecha_compromiso) IS TRUE)",
    }
    contact_lookup = contacts.select("gestion_id", "fecha_gestion", "resultado")
    contact_violations = explode_labels(
        contacts.join(invoice_dates, "factura_id", "left"), "regla", contact_rules
    )
    promise_violations = explode_labels(
        promises.join(contact_lookup, "gestion_id", "left").join(
            invoice_dates, "factura_id", "left"
        ),
        "regla",
        promise_rules,
    )
    return union_by_name(
        contact_violations.selectExpr(
            "'gestiones' AS tabla", "gestion_id AS registro_id", "regla"
        ),
        promise_violations.selectExpr(
            "'promesas_pago' AS tabla", "promesa_id AS registro_id", "regla"
        ),
    )


def invoice_id_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices issued earlier than the preceding invoice in numeric ID order, across the whole ledger."""
    # With leading zeros stripped, sorting by length and then lexicographically gives numeric order for any ID length.
    numbered_df = (
        read_table(spark, data_dir, "facturas")
        .filter("factura_id RLIKE '[0-9]'")
        .selectExpr(
            "factura_id",
            "fecha_emision",
            "regexp_extract(factura_id, '0*([0-9]+)') AS number",
        )
        .withColumn("digits", F.length("number"))
    )
    lagged_df = RangeBlocks(numbered_df, [], ["digits", "number", "factura_id"]).scan(
        numbered_df,
        lambda df, window: df.withColumns(
            {
                "anterior_id": F.lag("factura_id").over(window),
                "fecha_anterior": F.lag("fecha_emision").over(window),
            }
        ),
    )
    date_diffs = with_sql(
        lagged_df, dias_retroceso="datediff(fecha_anterior, fecha_emision)"
    )
    return date_diffs.filter("dias_retroceso > 0").drop("number", "digits")


def _with_parent_flag(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    return child_df.join(parent_df.selectExpr(key, "true AS has_parent"), key, "left")
