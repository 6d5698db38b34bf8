"""Streaming views of collection activity.

Contacts can be entered days or weeks late and must still be counted, so these streams do not use a watermark.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dunlin.catalogs import NO_CONTACT_RESULTS, PROMISE_RESULT
from dunlin.functions.common import to_sql_list
from dunlin.operators.arrays import register_pickle_by_value
from dunlin.operators.frames import (
    join_lookup,
    merged,
    union_by_name,
    summarise,
    run_concurrently,
    with_sql,
    explode_variants,
)
from dunlin.operators.spans import join_days_to_spans
from dunlin.sources.store import Release, Store
from dunlin.sources.tables import stream_table
from dunlin.sources.workspace import pin
from dunlin.streaming.batches import process_available, lookup_stored_rows
from dunlin.streaming.keyed_state import PART_ROWS, maintain_aggregates, assign_salt

WINDOW_DAYS = (1, 7)
BURST_GAP_MICROS = 30 * 60 * 1_000_000
UNREACHABLE_STREAK = 3

_IS_NO_CONTACT = f"resultado IN {to_sql_list(NO_CONTACT_RESULTS)}"


def stream_contact_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-client counts of contacts, successful contacts and promises in daily and sliding 7-day windows."""
    window_offsets = (
        {"dias": days, "back": offset} for days in WINDOW_DAYS for offset in range(days)
    )
    contacts = explode_variants(
        stream_table(spark, data_dir, "gestiones", files_per_batch),
        window_offsets,
        "dias int, back int",
    )
    store = Store(spark, output_dir)
    group_keys = ["cliente_id", "dias", "desde"]
    activity = summarise(
        with_sql(contacts, desde="date_sub(fecha_gestion, back)"),
        *group_keys,
        n_gestiones="count(*)",
        n_exitosas="count_if(contacto_exitoso)",
        n_promesas=f"count_if(resultado = '{PROMISE_RESULT}')",
        tasa_contacto="count_if(contacto_exitoso) / count(*)",
    )

    def upsert(updates_df: DataFrame, release: Release) -> None:
        release.replace(
            contact_activity=merged(
                store.get("contact_activity"), updates_df, *group_keys
            )
        )

    return process_available(
        activity, store, "contact_activity", upsert, "update"
    ).read("contact_activity")


def stream_contact_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Sessionise each client's contacts into bursts separated by gaps of more than 30 minutes.

    Spark's session windows emit nothing without a watermark and process each client in a single task. Bursts are kept
    as keyed state instead, salted into partitions of about ``part_rows`` contacts, and a late contact can merge two
    bursts at any time.
    """
    contacts = _stream_partitioned_contacts(
        spark, data_dir, "cliente_id", files_per_batch, part_rows
    )
    partial_bursts = contacts.selectExpr(
        "part",
        "cliente_id",
        "unix_micros(created_at) AS inicio",
        "unix_micros(created_at) AS fin",
        "1L AS n_gestiones",
        "bigint(contacto_exitoso) AS n_exitosas",
    )
    store = Store(spark, output_dir)
    return maintain_aggregates(
        partial_bursts,
        "cliente_id",
        _merge_partial_bursts,
        _finalise_bursts,
        store,
        "contact_bursts",
    )


def stream_no_answer_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Track each invoice's current streak of unanswered contacts, and flag contact details that need review.

    A late contact may fall inside the streak, so the keyed state stores the streak's contacts individually. Contacts
    before the last answered one cannot affect the streak and are compacted into a count on that contact's row.
    """
    contacts = _stream_partitioned_contacts(
        spark, data_dir, "factura_id", files_per_batch, part_rows
    )
    dated_contacts = with_sql(contacts, day="unix_date(fecha_gestion)", n="1L")
    state_rows = dated_contacts.select(
        "part", "factura_id", "day", "gestion_id", "resultado", "n"
    )
    return maintain_aggregates(
        state_rows,
        "factura_id",
        _compact_streaks,
        _finalise_streaks,
        Store(spark, output_dir),
        "no_answer_runs",
    )


def stream_promise_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the contact and promise streams to find contacts made while a promise was active.

    A match is emitted in the batch containing whichever row arrives last. The other row is looked up by invoice in its
    stream's stored history, so the join needs no streaming state and never drops late rows.
    """
    store = Store(spark, output_dir)
    name = "promise_followups"
    contact_columns = ["factura_id", "gestion_id", "fecha_gestion", "resultado"]
    promise_columns = [
        "factura_id",
        "promesa_id",
        "origin_id",
        "fecha_promesa",
        "fecha_compromiso",
    ]

    def join_batch(batch_df: DataFrame, release: Release) -> None:
        contacts, promises = batch_df.where("promesa_id IS NULL"), batch_df.where(
            "fecha_promesa <= fecha_compromiso"
        )
        stored_contacts, stored_promises = run_concurrently(
            spark,
            lambda: lookup_stored_rows(
                store, "contacts_seen", promises, "factura_id"
            ).select(contact_columns),
            lambda: lookup_stored_rows(
                store, "promises_seen", contacts, "factura_id"
            ).select(promise_columns),
        )
        contacts, promises = contacts.select(contact_columns), promises.select(
            promise_columns
        )
        release.append("contacts_seen", contacts, searched_by=["factura_id"])
        release.append("promises_seen", promises, searched_by=["factura_id"])
        join_inputs = (contacts, union_by_name(promises, stored_promises)), (
            stored_contacts,
            promises,
        )
        release.append(
            name, union_by_name(*(_join_followups(*pair) for pair in join_inputs))
        )

    contacts = stream_table(spark, data_dir, "gestiones", files_per_batch)
    promises = stream_table(spark, data_dir, "promesas_pago", files_per_batch)
    events = union_by_name(
        contacts.select(contact_columns),
        promises.withColumnRenamed("gestion_id", "origin_id").select(promise_columns),
    )
    return process_available(events, store, name, join_batch).read(name)


def _stream_partitioned_contacts(
    spark: SparkSession,
    data_dir: str,
    key: str,
    files_per_batch: int | None,
    part_rows: int,
) -> DataFrame:
    contacts = stream_table(spark, data_dir, "gestiones", files_per_batch)
    snapshot_df = spark.read.schema(contacts.schema).parquet(
        f"{data_dir}/gestiones.parquet"
    )
    return contacts.withColumn(
        "part", assign_salt(snapshot_df, key, "gestion_id", part_rows)
    )


def _join_followups(contacts: DataFrame, promises: DataFrame) -> DataFrame:
    date_columns = ("fecha_gestion", "fecha_promesa", "fecha_compromiso")
    joined_df = join_days_to_spans(contacts, promises, ["factura_id"], *date_columns)
    return joined_df.where("gestion_id != origin_id").selectExpr(
        "promesa_id",
        "gestion_id",
        "factura_id",
        "resultado",
        "datediff(fecha_gestion, fecha_promesa) AS dias_desde_promesa",
        "datediff(fecha_compromiso, fecha_gestion) AS dias_hasta_compromiso",
    )


def _merge_partial_bursts(stretches: pd.DataFrame) -> pd.DataFrame:
    sorted_pdf = stretches.sort_values(["cliente_id", "inicio"])
    prev_max_end = sorted_pdf.groupby("cliente_id").fin.cummax().shift(fill_value=0)
    is_burst_start = ~sorted_pdf.cliente_id.duplicated() | (
        sorted_pdf.inicio - prev_max_end > BURST_GAP_MICROS
    )
    aggregations = dict.fromkeys(sorted_pdf.columns, "first") | {
        "fin": "max",
        "n_gestiones": "sum",
        "n_exitosas": "sum",
    }
    return sorted_pdf.groupby(is_burst_start.cumsum()).agg(aggregations)


def _finalise_bursts(stretches: DataFrame) -> DataFrame:
    """Merge partial bursts across salted partitions into final bursts.

    Partial bursts starting in the same half hour always belong to the same burst. Pre-aggregating them limits each
    client's window partition to one row per half hour.
    """
    aggregations = dict(
        inicio="min(inicio)",
        fin="max(fin)",
        n_gestiones="sum(n_gestiones)",
        n_exitosas="sum(n_exitosas)",
    )
    bucketed_df = with_sql(
        stretches, half_hour=f"inicio - pmod(inicio, {BURST_GAP_MICROS})"
    )
    window_spec = "PARTITION BY cliente_id ORDER BY inicio"
    with_gaps = with_sql(
        summarise(bucketed_df, "cliente_id", "half_hour", **aggregations),
        pause=f"inicio - max(fin) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    with_burst_ids = with_sql(
        with_gaps, burst=f"count_if(pause > {BURST_GAP_MICROS}) OVER ({window_spec})"
    )
    bursts = summarise(with_burst_ids, "cliente_id", "burst", **aggregations).drop(
        "burst"
    )
    return pin(
        with_sql(bursts, inicio="timestamp_micros(inicio)", fin="timestamp_micros(fin)")
    )


def _compact_streaks(contacts: pd.DataFrame) -> pd.DataFrame:
    sorted_pdf = contacts.sort_values(
        ["factura_id", "day", "gestion_id"], ignore_index=True
    )
    answered_positions = sorted_pdf.index.to_series().mask(
        sorted_pdf.resultado.isin(NO_CONTACT_RESULTS), 0
    )
    counts = sorted_pdf.n.groupby(
        np.maximum(
            answered_positions.groupby(sorted_pdf.factura_id).transform("max"),
            sorted_pdf.index,
        )
    ).sum()
    return sorted_pdf.loc[counts.index].assign(n=counts)


def _finalise_streaks(contacts: DataFrame) -> DataFrame:
    contact_struct = "struct(day, gestion_id, resultado)"
    last_answered_df = summarise(
        contacts.where(f"NOT {_IS_NO_CONTACT}"),
        "factura_id",
        last_answered=f"max({contact_struct})",
    )
    streak_length_sql = (
        f"count_if(last_answered IS NULL OR {contact_struct} > last_answered)"
    )
    streaks = summarise(
        join_lookup(contacts, last_answered_df, "factura_id"),
        "factura_id",
        n_gestiones="sum(n)",
        ultima_fecha="date_from_unix_date(max(day))",
        ultimo_resultado=f"max({contact_struct}).resultado",
        num_no_contesta_cons=f"int({streak_length_sql})",
        revisar_datos=f"{streak_length_sql} >= {UNREACHABLE_STREAK}",
    )
    return pin(streaks)


register_pickle_by_value(__name__)
