"""Jobs that ingest requests for new invoices, contacts and promises into the ledger."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.ledger.intake import RequestBatch
from dunlin.ledger.records import (
    CONTACT_ID_PREFIX,
    PROMISE_ID_PREFIX,
    validate_contact_requests,
    validate_invoice_requests,
    validate_promise_requests,
    with_sequential_id,
)
from dunlin.ledger.rules import (
    INVOICE_CHANGE_RULES,
    IS_ACCEPTED,
    OPENS_DISPUTE,
    changed_invoices,
)
from dunlin.operators.frames import merged, with_sql
from dunlin.operators.ordered import last_per_group
from dunlin.sources.tables import conform_to_schema
from dunlin.sources.workspace import pin


def ingest_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests for new invoices, fill in defaults and ids, and append the accepted ones to the ledger."""
    batch = RequestBatch(
        spark, data_dir, output_dir, "crear_factura", "facturas", "clientes"
    )
    invoices, clients = batch.tables
    validated = with_sql(
        validate_invoice_requests(batch.pending, invoices, clients),
        **INVOICE_CHANGE_RULES["crear_factura"].result,
    )
    output_columns = (
        "factura_id",
        "cliente_id",
        "estado_factura",
        "condicion_dias",
        "monto",
        "saldo_pendiente",
        "dias_mora_real",
    )
    with batch.applying(_select_outcomes(validated, *output_columns)) as release:
        release.append(
            "facturas",
            conform_to_schema(validated.filter(IS_ACCEPTED), "facturas"),
            start=invoices,
        )
    return batch.journal()


def ingest_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate new collection contacts against their invoices, append the accepted ones and open their disputes."""
    batch = RequestBatch(
        spark, data_dir, output_dir, "crear_gestion", "facturas", "gestiones"
    )
    invoices, contacts = batch.tables
    with_ids = with_sequential_id(
        pin(validate_contact_requests(batch.pending, invoices)),
        CONTACT_ID_PREFIX,
        contacts,
        "gestion_id",
    )
    validated = with_sql(with_ids, abre_disputa=OPENS_DISPUTE)
    accepted = validated.filter(IS_ACCEPTED)
    disputes = last_per_group(
        accepted.filter("abre_disputa"), ["solicitud_id"], ["factura_id"]
    )
    output_columns = (
        "gestion_id",
        "factura_id",
        "cliente_id",
        "fecha_gestion",
        "dias_mora_en_gestion",
        "abre_disputa",
    )
    with batch.applying(_select_outcomes(validated, *output_columns)) as release:
        release.append(
            "gestiones", conform_to_schema(accepted, "gestiones"), start=contacts
        )
        release.replace(
            facturas=merged(
                invoices, changed_invoices(disputes, "crear_gestion"), "factura_id"
            )
        )
    return batch.journal()


def ingest_promises(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate new promises to pay, allowing one per contact, and append them as active."""
    batch = RequestBatch(
        spark, data_dir, output_dir, "crear_promesa", "gestiones", "promesas_pago"
    )
    contacts, promises = batch.tables
    validated = pin(validate_promise_requests(batch.pending, contacts, promises))
    with_ids = with_sequential_id(validated, PROMISE_ID_PREFIX, promises, "promesa_id")
    output_columns = (
        "promesa_id",
        "gestion_id",
        "factura_id",
        "cliente_id",
        "fecha_promesa",
        "fecha_compromiso",
    )
    with batch.applying(
        _select_outcomes(with_ids, *output_columns, "estado_promesa")
    ) as release:
        release.append(
            "promesas_pago",
            conform_to_schema(with_ids.filter(IS_ACCEPTED), "promesas_pago"),
            start=promises,
        )
    return batch.journal()


def _select_outcomes(validated: DataFrame, *output_columns: str) -> DataFrame:
    return validated.selectExpr(
        "solicitud_id",
        "outcome",
        *(f"if({IS_ACCEPTED}, {name}, NULL) AS {name}" for name in output_columns),
    )
