"""End-of-day reconciliation of the promise table."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import PERIOD_END
from dunlin.functions.cutoff import is_active
from dunlin.operators.frames import join_lookup, merged, summarise, with_sql
from dunlin.sources.store import Store
from dunlin.sources.tables import read_tables
from dunlin.sources.workspace import pin

PROMISE_CLOSING_JOURNAL = "promise_closing_journal"


def promise_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = PERIOD_END,
) -> DataFrame:
    """Resolve active promises as kept, replaced or broken, based on payments and due dates.

    Publishes the promise table, a journal of each day's changes, the active promises of unknown invoices, and the
    active invoices of the clients whose promises changed, which need rescoring. Later runs with the same output
    location start from the published table, so a rerun is idempotent and reports the same changes for the day.
    """
    store = Store(spark, output_dir)
    is_today = F.col("dia") == today
    promises, invoices = read_tables(
        spark, data_dir, "promesas_pago", "facturas", newer=store
    )
    resolved = pin(resolve_active_promises(promises, invoices, today))
    changed = resolved.filter(
        "is_known AND estado_promesa != 'activa' OR se_cumplio != se_cumplio_anterior"
    )
    if (
        store.progress.get(PROMISE_CLOSING_JOURNAL) != today.toordinal()
        or not changed.isEmpty()
    ):
        closed_at = F.lit(datetime.combine(today, time.max, UTC))
        updates = changed.withColumns({"updated_at": closed_at, "dia": F.lit(today)})
        orphans = resolved.filter("NOT is_known").selectExpr(
            *promises.columns, "'unknown_invoice' AS reason"
        )
        with store.release() as release:
            release.progress[PROMISE_CLOSING_JOURNAL] = today.toordinal()
            release.append(PROMISE_CLOSING_JOURNAL, updates.drop("is_known"))
            affected_clients = (
                release.read(PROMISE_CLOSING_JOURNAL)
                .filter(is_today)
                .select("cliente_id", "dia")
                .distinct()
            )
            stale_invoices = join_lookup(
                invoices.filter(is_active(today)),
                affected_clients,
                "cliente_id",
                how="inner",
            )
            release.replace(
                promesas_pago=merged(promises, updates, "promesa_id"),
                promises_set_aside=orphans,
                invoices_to_rescore=stale_invoices.select(
                    "dia", "factura_id", "cliente_id"
                ),
            )
    change_flags = (
        store.read(PROMISE_CLOSING_JOURNAL)
        .filter(is_today)
        .select("promesa_id", F.lit(True).alias("cambio"))
        .distinct()
    )
    return (
        store.read("promesas_pago")
        .join(change_flags, "promesa_id", "left")
        .selectExpr(
            "promesa_id",
            "factura_id",
            "cliente_id",
            "if(cambio, 'activa', estado_promesa) AS estado_anterior",
            "estado_promesa",
            "se_cumplio",
            "cambio IS TRUE AS cambio",
        )
    )


def resolve_active_promises(
    promises: DataFrame, invoices: DataFrame, today: date
) -> DataFrame:
    """Recompute the status of the active promises made on or before ``today``.

    Payments take precedence. Without one, a promise is replaced if its invoice received a later promise by its due
    date, and is otherwise broken once that date has passed. Promises of unknown invoices (``is_known`` is false) are
    returned unchanged.
    """
    eligible = promises.filter(
        (F.col("fecha_promesa") <= today) & (F.col("estado_promesa") != "cancelada")
    )
    # Aggregate per day first, so each window partition is bounded by the number of days, not the number of promises.
    promise_days = with_sql(
        summarise(
            eligible, "factura_id", "fecha_promesa", last_of_day="max(promesa_id)"
        ),
        next_day="lead(fecha_promesa) OVER (PARTITION BY factura_id ORDER BY fecha_promesa)",
    )
    paid_on_expr = f"if(fecha_pago_real <= '{today}', fecha_pago_real, NULL) AS paid_on"
    matched_days = promise_days.join(
        invoices.selectExpr("factura_id", paid_on_expr), "factura_id"
    )
    with_status = with_sql(
        join_lookup(
            eligible.filter("estado_promesa = 'activa'"),
            matched_days,
            "factura_id",
            "fecha_promesa",
        ),
        is_known="last_of_day IS NOT NULL",
        se_cumplio_anterior="se_cumplio",
        estado_promesa=f"""CASE
            WHEN last_of_day IS NULL THEN 'activa'
            WHEN paid_on <= fecha_compromiso THEN 'cumplida'
            WHEN paid_on > fecha_compromiso THEN 'incumplida'
            WHEN if(promesa_id < last_of_day, fecha_promesa, next_day) <= fecha_compromiso THEN 'reemplazada'
            WHEN fecha_compromiso < '{today}' THEN 'incumplida'
            ELSE 'activa' END""",
    )
    resolved = with_sql(
        with_status, se_cumplio="if(is_known, estado_promesa = 'cumplida', se_cumplio)"
    )
    return resolved.select(*promises.columns, "se_cumplio_anterior", "is_known")
