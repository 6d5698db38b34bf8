"""Point-in-time views of clients, invoices, contacts and promises, excluding data after the cutoff date."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import CHANNEL_LABELS, REASON_LABELS, RESULT_LABELS
from dunlin.defaults import CUTOFF_DATE
from dunlin.functions.common import first_match, contains_ignore_case, translate
from dunlin.functions.cutoff import (
    is_updated_after,
    is_active,
    is_issued,
    is_paid,
    is_withdrawn,
    observable_days_late,
    mask_until_paid,
    is_promise_expired,
    queue_state,
)
from dunlin.operators.frames import create_small_table, union_by_name
from dunlin.operators.ordered import paginate, with_row_number
from dunlin.sources.tables import read_table, read_tables


def invoices_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    cut: date = CUTOFF_DATE,
    invoice_ids: Sequence[str] = (),
    client_id: str | None = None,
    active_only: bool = False,
    page: int | None = None,
    page_size: int = 50,
) -> DataFrame:
    """Return the invoices issued by the cutoff. ``orden_cobro`` ranks the selected open invoices, earliest due first.

    Pagination is ordered by invoice id.
    """
    issued = read_table(spark, data_dir, "facturas").filter(
        is_active(cut) if active_only else is_issued(cut)
    )
    issued = _filter_by_invoice_ids(issued, invoice_ids)
    if client_id is not None:
        issued = issued.filter(F.col("cliente_id") == client_id)
    ranked_active = with_row_number(
        issued.filter(is_active(cut)),
        ["fecha_vencimiento", "factura_id"],
        name="orden_cobro",
    )
    result = union_by_name(ranked_active, issued.filter(~is_active(cut)))
    if page is not None:
        page_ids = paginate(
            with_row_number(issued.select("factura_id"), ["factura_id"]),
            page_size,
            page,
        )
        result = result.join(page_ids, "factura_id", "left_semi")
    state = first_match(
        [(is_withdrawn(), F.col("estado_factura")), (is_paid(cut), "pagada")], "abierta"
    )
    return result.select(
        "factura_id",
        "cliente_id",
        state.alias("estado_factura"),
        queue_state(cut).alias("estado_corte"),
        *(
            mask_until_paid(name, cut).alias(name)
            for name in ("fecha_pago_real", "dias_mora_real", "target_mora")
        ),
        F.coalesce(mask_until_paid("saldo_pendiente", cut), "monto").alias(
            "saldo_pendiente"
        ),
        observable_days_late(cut).alias("dias_mora_observable"),
        "orden_cobro",
    )


def promises_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    cut: date = CUTOFF_DATE,
    invoice_ids: Sequence[str] = (),
) -> DataFrame:
    """Return each invoice's promises up to the cutoff, numbered by date. Those updated later are reported as active."""
    promises, invoices = read_tables(spark, data_dir, "promesas_pago", "facturas")
    return _number_events(
        promises, invoices, "fecha_promesa", "promesa_id", cut, invoice_ids
    ).select(
        "promesa_id",
        "factura_id",
        "orden",
        "fecha_promesa",
        "fecha_compromiso",
        F.when(is_updated_after(cut), "activa")
        .otherwise(F.col("estado_promesa"))
        .alias("estado_promesa"),
        (F.col("se_cumplio") & ~is_updated_after(cut)).alias("se_cumplio"),
        is_promise_expired(cut).alias("vencida"),
    )


def contact_timeline(
    spark: SparkSession,
    data_dir: str,
    cut: date = CUTOFF_DATE,
    invoice_ids: Sequence[str] = (),
) -> DataFrame:
    """Return each invoice's contacts up to the cutoff, numbered by date, with display labels and a collector summary."""
    contacts, invoices = read_tables(spark, data_dir, "gestiones", "facturas")
    labelled = _number_events(
        contacts, invoices, "fecha_gestion", "gestion_id", cut, invoice_ids
    ).withColumns(
        {
            "canal_label": _display_label("canal", CHANNEL_LABELS),
            "resultado_label": _display_label("resultado", RESULT_LABELS),
        }
    )
    contact_status = F.when(F.col("contacto_exitoso"), "Contacto exitoso").otherwise(
        "Sin contacto"
    )
    outcome_text = F.when(
        F.col("resultado") == "pagado",
        "El cliente dice haber pagado, pero solo un pago registrado cierra la factura.",
    ).otherwise(
        F.concat(
            contact_status,
            F.lit(" ("),
            "canal_label",
            F.lit("): "),
            "resultado_label",
            F.lit("."),
        )
    )
    days_late = F.col("dias_mora_en_gestion")
    summary_text = F.concat_ws(
        " ",
        outcome_text,
        F.when(
            days_late > 0,
            F.concat(F.lit("Dias de mora: "), days_late.cast("string"), F.lit(".")),
        ),
        F.concat(
            F.lit("Motivo: "),
            _display_label("motivo_no_pago", REASON_LABELS),
            F.lit("."),
        ),
    )
    return labelled.select(
        "gestion_id",
        "factura_id",
        "orden",
        "fecha_gestion",
        "canal_label",
        "resultado_label",
        summary_text.alias("interpretacion"),
    )


def customer_search(
    spark: SparkSession,
    data_dir: str,
    text: str = " LOGÍSTICA ",
    sector: str | None = None,
    page: int | None = None,
    page_size: int = 50,
    all_fields: bool = False,
) -> DataFrame:
    """Return the clients whose name contains ``text``, with their stored segment, paginated in name order.

    Matching is case-insensitive, accent-sensitive and literal (no wildcards). ``all_fields`` also searches id and sector.
    """
    clients, segments = read_tables(spark, data_dir, "clientes", "segmentos_cliente")
    search_col = (
        F.concat_ws(" ", "cliente_id", "nombre", "sector")
        if all_fields
        else F.col("nombre")
    )
    matches = clients.filter(contains_ignore_case(search_col, text))
    if sector is not None:
        matches = matches.filter(F.col("sector") == sector)
    paginated = paginate(
        with_row_number(matches, ["nombre", "cliente_id"]), page_size, page
    )
    return paginated.join(segments, "cliente_id", "left").select(
        "cliente_id",
        "nombre",
        "sector",
        "cluster",
        "rating_estrellas",
        "posicion",
        "pagina",
        "total_paginas",
    )


def customer_lookup(
    spark: SparkSession, data_dir: str, client_ids: Sequence[str]
) -> DataFrame:
    """Look up clients and their stored segment by id; ``encontrado`` is false for unknown ids."""
    clients, segments = read_tables(spark, data_dir, "clientes", "segmentos_cliente")
    unique_ids = list(dict.fromkeys(client_ids))
    matched_clients = clients.filter(F.col("cliente_id").isin(unique_ids)).join(
        segments, "cliente_id", "left"
    )
    result = create_small_table(spark, zip(unique_ids), "cliente_id string").join(
        matched_clients, "cliente_id", "left"
    )
    return result.withColumn("encontrado", F.col("nombre").isNotNull())


def _filter_by_invoice_ids(df: DataFrame, invoice_ids: Sequence[str]) -> DataFrame:
    return df.filter(F.col("factura_id").isin(*invoice_ids)) if invoice_ids else df


def _number_events(
    events: DataFrame,
    invoices: DataFrame,
    date_col: str,
    key: str,
    cut: date,
    invoice_ids: Sequence[str],
) -> DataFrame:
    filtered = _filter_by_invoice_ids(
        events.filter(F.col(date_col) <= cut), invoice_ids
    )
    numbered = with_row_number(filtered, [date_col, key], ["factura_id"]).withColumn(
        "orden", F.col("posicion").cast("int")
    )
    return numbered.join(invoices, "factura_id", "left_semi")


def _display_label(column: str, labels: Mapping[str, str]) -> Column:
    return translate(F.col(column), labels, F.initcap(F.translate(column, "_", " ")))
