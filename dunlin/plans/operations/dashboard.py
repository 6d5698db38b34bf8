"""Portfolio dashboard for managers: KPIs, risk profile, exposure and alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import CLASSES, DISPUTE_RESULT, HIGH_RISK_CLASSES
from dunlin.defaults import CUTOFF_DATE, PERIOD_END, PERIOD_START
from dunlin.features.live import get_invoices_at_cutoff, with_live_payment_features
from dunlin.functions.actions import IS_HIGH_AMOUNT
from dunlin.functions.common import to_sql_list, to_utc_date
from dunlin.functions.cutoff import (
    is_updated_after,
    is_active,
    is_overdue,
    is_withdrawn,
    is_promise_active,
    queue_state,
)
from dunlin.functions.scores import PRIORITY_LEVELS, priority_sort_key, priority_band
from dunlin.models.history import with_stored_scores
from dunlin.operators.frames import (
    explode_labels,
    create_small_table,
    union_by_name,
    summarise,
    with_sql,
)
from dunlin.operators.ordered import top_per_group
from dunlin.operators.spans import sum_spans_by_day, trim_overlaps
from dunlin.plans.operations.queues import (
    QUEUE_TABLES,
    build_open_queue,
    with_expired_promise,
)
from dunlin.sources.tables import read_tables
from dunlin.sources.workspace import pin

RECENT_CONTACT_DAYS = 14
CONCENTRATION_TOP_N = 10

ALERTS = {
    "promesa_vencida": "promise_expired",
    "atraso_critico": "predicted_class = '+90'",
    "sin_gestion_reciente": f"""fecha_vencimiento < fecha_corte
        AND (datediff(fecha_corte, last_contact) < {RECENT_CONTACT_DAYS}) IS NOT TRUE""",
    "disputa_activa": "disputed",
    "monto_alto_riesgo": f"predicted_class IN {to_sql_list(HIGH_RISK_CLASSES)} AND {IS_HIGH_AMOUNT}",
}


def dashboard_summary(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Compute the KPIs as of the cutoff date. Invoices paid after the cutoff count at their full amount."""
    invoices, promises = read_tables(spark, data_dir, "facturas", "promesas_pago")
    active = is_active(cut)
    flagged_invoices = invoices.withColumns(
        {
            "active": active,
            "owed": F.when(active, F.col("monto")),
            "overdue": active & is_overdue(cut),
            "disputed": active
            & (F.col("estado_factura") == "en_disputa")
            & ~is_updated_after(cut),
        }
    )
    promise_in_effect = F.lit(cut).between(
        F.col("fecha_promesa"), F.col("fecha_compromiso")
    ) & is_promise_active(cut)
    return _compute_kpis(flagged_invoices, promises.filter(promise_in_effect), cut)


def dashboard_current_balances(
    spark: SparkSession, data_dir: str, today: date = PERIOD_END
) -> DataFrame:
    """Compute the KPIs from the current statuses and balances, without point-in-time reconstruction."""
    invoices, promises = read_tables(spark, data_dir, "facturas", "promesas_pago")
    is_open = F.col("estado_factura") == "abierta"
    flagged_invoices = invoices.withColumns(
        {
            "active": is_open,
            "owed": F.col("saldo_pendiente"),
            "overdue": is_open & is_overdue(today),
            "disputed": F.col("estado_factura") == "en_disputa",
        }
    )
    return _compute_kpis(
        flagged_invoices, promises.filter("estado_promesa = 'activa'"), today
    )


def dashboard_daily_series(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compute the KPIs for every day of a period in a single pass, rather than one pass per day."""
    invoices, promises = read_tables(spark, data_dir, "facturas", "promesas_pago")
    invoice_spans = invoices.filter(~is_withdrawn()).selectExpr(
        "cliente_id",
        "fecha_vencimiento",
        "fecha_emision AS start",
        "fecha_pago_real AS stop",
        "monto AS amount",
    )
    overdue_spans = with_sql(
        invoice_spans, start="greatest(start, date_add(fecha_vencimiento, 1))"
    )
    bounded_overdue_spans = overdue_spans.withColumn(
        "stop", F.coalesce("stop", F.date_add(F.lit(end), 1))
    )
    resolved_on = F.when(F.col("estado_promesa") != "activa", to_utc_date("updated_at"))
    promise_spans = promises.select(
        F.col("fecha_promesa").alias("start"),
        F.least(F.date_add("fecha_compromiso", 1), resolved_on).alias("stop"),
    )
    days = spark.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    daily_totals = sum_spans_by_day(
        days,
        active=with_sql(invoice_spans, amount="1"),
        owed=invoice_spans,
        overdue=overdue_spans,
        debtors=with_sql(
            trim_overlaps(bounded_overdue_spans, "cliente_id"), amount="1"
        ),
        promises=with_sql(promise_spans, amount="1"),
    )
    return daily_totals.selectExpr(
        "day AS fecha_corte",
        "bigint(active) AS facturas_activas",
        "double(owed) AS monto_pendiente",
        "double(overdue) AS monto_vencido",
        "bigint(debtors) AS clientes_con_monto_vencido",
        "bigint(promises) AS promesas_activas",
    )


def portfolio_insights(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Profile the preventive and overdue queues: counts by priority band and class, mean risk and concentration."""
    queue = pin(
        build_open_queue(*read_tables(spark, data_dir, *QUEUE_TABLES), cut).select(
            "estado_corte",
            "factura_id",
            "monto",
            "predicted_class",
            "priority_score_0_100",
            "any_late_probability",
            "high_risk_probability",
            priority_band().alias("nivel"),
        )
    )
    profile = summarise(
        queue,
        "estado_corte",
        n_facturas="count(*)",
        n_puntuadas="count(priority_score_0_100)",
        **{
            f"n_{level.lower()}": f"count_if(nivel = '{level}')"
            for level in PRIORITY_LEVELS
        },
        any_late_medio="avg(any_late_probability)",
        high_risk_medio="avg(high_risk_probability)",
        **{
            f"n_{name.lstrip('+')}": f"count_if(predicted_class = '{name}')"
            for name in CLASSES
        },
        whole="sum(monto)",
    )
    top_invoices = top_per_group(
        queue,
        [priority_sort_key(), "factura_id"],
        ["estado_corte"],
        CONCENTRATION_TOP_N,
    )
    joined = profile.join(
        summarise(top_invoices, "estado_corte", head="sum(monto)"), "estado_corte"
    )
    return with_sql(joined, concentracion_top10="head / greatest(whole, 1)").drop(
        "head", "whole"
    )


def exposure_rollup(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Roll up open exposure by sector, queue and priority level, labelling subtotals and the grand total ``TOTAL``."""
    invoices, clients, predictions = read_tables(spark, data_dir, *QUEUE_TABLES)
    scored = with_stored_scores(
        invoices.filter(is_active(cut)), predictions, cut
    ).withColumns({"estado_corte": queue_state(cut), "nivel": priority_band()})
    per_client = summarise(
        scored,
        "cliente_id",
        "estado_corte",
        "nivel",
        invoices="count(*)",
        owed="sum(monto)",
    )
    rollup_cols = ("sector", "estado_corte", "nivel")
    totals = (
        per_client.join(clients, "cliente_id", "left")
        .fillna({"sector": "sin_cliente"})
        .rollup(*rollup_cols)
        .agg(
            F.sum("invoices").alias("n_facturas"),
            F.countDistinct("cliente_id").alias("n_clientes"),
            F.sum("owed").alias("monto"),
        )
    )
    # A rollup of an empty DataFrame has no grand total row, so union in a row of zeros.
    zero_totals = create_small_table(
        spark, [(0, 0, 0.0)], "n_facturas bigint, n_clientes bigint, monto double"
    )
    merged = summarise(
        union_by_name(totals, zero_totals),
        *rollup_cols,
        **{name: f"sum({name})" for name in zero_totals.columns},
    )
    return merged.fillna("TOTAL", list(rollup_cols))


def portfolio_alerts(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Return one row per active invoice and triggered alert."""
    invoices, clients, predictions, contacts, promises = read_tables(
        spark, data_dir, *QUEUE_TABLES, "gestiones", "promesas_pago"
    )
    active_invoices = with_live_payment_features(
        get_invoices_at_cutoff(invoices.filter(is_active(cut)), cut),
        invoices,
        clients,
        cut,
    )
    contact_summary = summarise(
        contacts.filter(F.col("fecha_gestion") <= cut),
        "factura_id",
        last_contact="max(fecha_gestion)",
        disputed=f"bool_or(resultado = '{DISPUTE_RESULT}')",
    )
    enriched = with_expired_promise(
        with_stored_scores(active_invoices, predictions, cut), promises, cut
    )
    alerts = explode_labels(
        enriched.join(contact_summary, "factura_id", "left"), "alerta", ALERTS
    )
    return alerts.select("factura_id", "alerta", "cliente_id", "monto")


def _compute_kpis(
    flagged_invoices: DataFrame, active_promises: DataFrame, as_of_date: date
) -> DataFrame:
    totals = summarise(
        flagged_invoices,
        total_facturas="count(*)",
        facturas_activas="count_if(active)",
        monto_pendiente="coalesce(sum(owed), 0)",
        monto_vencido="coalesce(sum(if(overdue, owed, 0)), 0)",
        clientes_con_monto_vencido="count(DISTINCT if(overdue, cliente_id, NULL))",
        facturas_en_disputa="count_if(disputed)",
    )
    promise_count = active_promises.agg(F.count("*")).scalar().alias("promesas_activas")
    return totals.select(
        F.lit(as_of_date).alias("fecha_corte"),
        *totals.columns[:-1],
        promise_count,
        "facturas_en_disputa",
    )
