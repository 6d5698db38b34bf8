"""Client history features as of each invoice's issue date, as defined for training.

To avoid joining every invoice to all earlier ones, each payment, contact and promise becomes an event dated when it
becomes visible to later invoices. One ordered scan per client then computes the cumulative state at each invoice.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from dunlin.operators.frames import KeyFilter, join_lookup, union_by_name, with_sql
from dunlin.operators.ordered import RangeBlocks, ScanStep, scan_aggregates, scan_top_k
from dunlin.operators.spans import join_days_to_spans
from dunlin.sources.workspace import pin

# Within a day, events for older invoices sort first. Invoices issued that day come next in ID order, each followed by
# any of its own events dated on or before its issue date.
_ORDER_COLUMNS = ("day", "among_issues", "factura_id", "is_event")
_RECENT_COLUMNS = ("recent_1", "recent_2", "recent_3")

COLLECTION_COUNT_COLUMNS = ("contacted", "reached", "promised", "resolved", "kept")
COLLECTION_FEATURE_EXPRS = {
    "tasa_contacto_cliente": "coalesce(try_divide(reached, contacted), 0.5D)",
    "promesas_total": "int(promised)",
    "num_promesas_rotas": "int(resolved - kept)",
    "tasa_cumpl_promesas": "coalesce(try_divide(kept, resolved), 1D)",
}
PAYMENT_COLUMNS = (
    "num_facturas_prev",
    "monto_promedio_hist",
    "ratio_monto",
    "mora_promedio_hist",
    "mora_ultimo_tramo",
    "tasa_cumplimiento",
    "moras_consecutivas",
)


def compute_payment_history(invoices: DataFrame) -> DataFrame:
    """Compute payment features for each invoice from the client's earlier invoices."""
    timeline = union_by_name(
        _build_issue_events(invoices), _build_payment_events(invoices)
    )
    return _with_payment_columns(
        _scan_at_issue_dates(timeline, timeline, _payment_scan_step)
    )


def compute_collection_history(
    invoices: DataFrame, contacts: DataFrame, promises: DataFrame
) -> DataFrame:
    """Compute contact and promise features for each invoice from the client's earlier invoices."""
    issue_events = _build_issue_events(invoices)
    issue_states = _scan_at_issue_dates(
        union_by_name(
            issue_events, _build_collection_events(invoices, contacts, promises)
        ),
        issue_events,
        collection_step,
    )
    return with_sql(issue_states, **COLLECTION_FEATURE_EXPRS).select(
        "factura_id", *COLLECTION_FEATURE_EXPRS
    )


def compute_client_history(
    invoices: DataFrame,
    contacts: DataFrame,
    promises: DataFrame,
    asked: KeyFilter | None = None,
) -> DataFrame:
    """Compute payment and collection features in a single scan, optionally filtering the invoices with ``asked``."""
    timeline = union_by_name(
        _build_issue_events(invoices), _build_payment_events(invoices)
    )
    issue_states = _scan_at_issue_dates(
        union_by_name(timeline, _build_collection_events(invoices, contacts, promises)),
        timeline,
        _client_history_scan_step,
    )
    return _with_payment_columns(
        with_sql(issue_states, **COLLECTION_FEATURE_EXPRS),
        *COLLECTION_FEATURE_EXPRS,
        asked=asked,
    )


def collection_step(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the running counts used to derive the collection features."""
    return scan_aggregates(rows, window, sums=COLLECTION_COUNT_COLUMNS)


def _scan_at_issue_dates(
    timeline: DataFrame, partitioning_events: DataFrame, step: ScanStep
) -> DataFrame:
    return (
        RangeBlocks(partitioning_events, ["cliente_id"], _ORDER_COLUMNS)
        .scan(timeline, step)
        .filter("NOT is_event")
    )


def _build_issue_events(invoices: DataFrame) -> DataFrame:
    ends_streak = "(target_mora <=> 'on_time' OR fecha_pago_real IS NULL)"
    blocks_streak = f"(NOT {ends_streak} AND fecha_pago_real > fecha_emision)"
    return invoices.selectExpr(
        "cliente_id",
        "fecha_emision AS day",
        "true AS among_issues",
        "factura_id",
        "false AS is_event",
        "monto",
        "1 AS issued",
        "monto AS billed",
        f"int({ends_streak}) AS last_end",
        f"int({blocks_streak}) AS last_hold",
        f"if({blocks_streak}, fecha_pago_real, NULL) AS held_until",
    )


def _event_time_exprs(date_column: str) -> list[str]:
    return [
        f"greatest({date_column}, fecha_emision) AS day",
        f"{date_column} <= fecha_emision AS among_issues",
        "true AS is_event",
    ]


def _build_payment_events(invoices: DataFrame) -> DataFrame:
    payment_struct = "struct(fecha_emision, factura_id, dias_mora_real AS days)"
    return invoices.filter("fecha_pago_real IS NOT NULL").selectExpr(
        "cliente_id",
        "factura_id",
        *_event_time_exprs("fecha_pago_real"),
        "1 AS settled",
        "int(target_mora <=> 'on_time') AS punctual",
        "dias_mora_real AS late_days",
        "int(dias_mora_real IS NOT NULL) AS timed",
        f"{payment_struct} AS {_RECENT_COLUMNS[0]}",
        *(
            f"if(false, {payment_struct}, NULL) AS {name}"
            for name in _RECENT_COLUMNS[1:]
        ),
    )


def _build_collection_events(
    invoices: DataFrame, contacts: DataFrame, promises: DataFrame
) -> DataFrame:
    records = union_by_name(
        contacts.selectExpr(
            "factura_id",
            "fecha_gestion AS made",
            "1 AS contacted",
            "int(contacto_exitoso) AS reached",
        ),
        promises.selectExpr(
            "factura_id",
            "fecha_promesa AS made",
            "fecha_compromiso",
            "stack(2, 1, 0, 0, 0, 1, int(se_cumplio)) AS (promised, resolved, kept)",
        ),
    )
    resolution_date_sql = (
        "greatest(made, least(fecha_pago_real, date_add(fecha_compromiso, 1)))"
    )
    dated_records = with_sql(
        records.join(invoices, "factura_id"),
        known=f"if(resolved = 1, {resolution_date_sql}, made)",
    )
    events = dated_records.selectExpr(
        "cliente_id",
        "if(known <= fecha_emision, factura_id, NULL) AS factura_id",
        *_event_time_exprs("known"),
        *COLLECTION_COUNT_COLUMNS,
    )
    return events.groupBy("cliente_id", *_ORDER_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in COLLECTION_COUNT_COLUMNS)
    )


def _payment_scan_step(rows: DataFrame, window: WindowSpec) -> DataFrame:
    running_aggregates = scan_aggregates(
        rows,
        window,
        sums=["issued", "billed", "settled", "punctual", "late_days", "timed"],
        latest=["held_until"],
        marks={"last_end": "issued", "last_hold": "issued"},
    )
    lag_columns = {
        f"{name}_before": F.lag(name).over(window)
        for name in ("billed", "last_end", "last_hold", "held_until")
    }
    return scan_top_k(running_aggregates, window, _RECENT_COLUMNS).withColumns(
        lag_columns
    )


def _client_history_scan_step(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Count contacts and promises, then drop them before the costly payment step. Keep the last row for its totals."""
    running_counts = collection_step(rows, window).withColumn(
        "is_last", F.lead("is_event").over(window).isNull()
    )
    return _payment_scan_step(
        running_counts.filter(
            "issued IS NOT NULL OR settled IS NOT NULL OR is_last"
        ).drop("is_last"),
        window,
    )


def _with_payment_columns(
    issue_states: DataFrame, *extra_columns: str, asked: KeyFilter | None = None
) -> DataFrame:
    recent_days_sql = " + ".join(
        f"coalesce(bigint({name}.days), 0)" for name in _RECENT_COLUMNS
    )
    recent_count_sql = " + ".join(
        f"int({name}.days IS NOT NULL)" for name in _RECENT_COLUMNS
    )
    summary = issue_states.selectExpr(
        "factura_id",
        "cliente_id",
        "day",
        "int(issued - 1) AS num_facturas_prev",
        "coalesce(try_divide(billed_before, issued - 1), monto) AS monto_promedio_hist",
        "if(monto_promedio_hist > 0, monto / monto_promedio_hist, 1) AS ratio_monto",
        "coalesce(try_divide(late_days, timed), 0) AS mora_promedio_hist",
        f"coalesce(try_divide({recent_days_sql}, {recent_count_sql}), 0) AS mora_ultimo_tramo",
        "coalesce(try_divide(punctual, settled), 1) AS tasa_cumplimiento",
        "coalesce(last_end_before, 0) AS last_end",
        "if(held_until_before > day, last_hold_before, NULL) AS nearest_hold",
        "last_hold_before > last_end_before AND held_until_before <= day AS look_further",
        "if(last_hold = issued, held_until, NULL) AS holds_until",
        *extra_columns,
    )
    return _with_late_streak(pin(summary), asked).select(
        "factura_id", *PAYMENT_COLUMNS, *extra_columns
    )


def _with_late_streak(issue_states: DataFrame, asked: KeyFilter | None) -> DataFrame:
    """Add the number of consecutive late payments immediately preceding each invoice.

    An invoice paid on time or never paid ends the streak permanently, which the scan tracks. An invoice paid late
    blocks the streak only until its payment date. If the nearest such invoice is already paid, an older one may still
    be outstanding; these are found with a range join on the invoices since the streak last ended, aggregated by day.
    """
    streak_keys = ["cliente_id", "last_end"]
    blocking_intervals = (
        issue_states.filter("holds_until IS NOT NULL")
        .groupBy(
            *streak_keys,
            F.date_add("day", 1).alias("first"),
            F.date_sub("holds_until", 1).alias("last"),
        )
        .agg((F.max("num_facturas_prev") + 1).alias("older_hold"))
    )
    target_invoices = asked(issue_states) if asked else issue_states
    lookup_dates = (
        target_invoices.filter("look_further").select(*streak_keys, "day").distinct()
    )
    older_blockers = (
        join_days_to_spans(
            lookup_dates, blocking_intervals, streak_keys, "day", "first", "last"
        )
        .groupBy(*streak_keys, "day")
        .agg(F.max("older_hold").alias("older_hold"))
    )
    return with_sql(
        join_lookup(target_invoices, older_blockers, *streak_keys, "day"),
        moras_consecutivas="int(num_facturas_prev - greatest(last_end, nearest_hold, older_hold))",
    )
