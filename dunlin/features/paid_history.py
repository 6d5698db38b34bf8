"""Serving-time payment history: a client's invoices issued before a given invoice and paid by the cutoff date.

Invoices issued on the same day share their history, so this module operates on *lookups*: distinct rows of client,
issue date and cutoff date. Payments are pre-aggregated by client and issue date before the client-level windows run, so
a client's row count is bounded by the number of dates rather than the number of invoices.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dunlin.operators.frames import union_by_name, summarise, with_sql
from dunlin.operators.ordered import RangeBlocks, scan_aggregates, cumulative_frame
from dunlin.operators.spans import join_days_to_spans, state_as_of
from dunlin.sources.workspace import pin

LOOKUP_KEYS = ["cliente_id", "fecha_emision", "fecha_corte"]
_ISSUE_DATE_KEYS = LOOKUP_KEYS[:2]

# Aggregates over a set of paid invoices. ``before_streak`` counts the invoices up to and including the last one paid on
# time, and ``newest_late`` is the number of days late of the most recently issued one.
_SUM_COLUMNS = ["paid", "billed", "late_days", "punctual"]
_SUMMARY_COLUMNS = [*_SUM_COLUMNS, "before_streak", "newest_late"]


def with_paid_summary(
    lookups: DataFrame, invoices: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Add the ``history`` struct to each lookup row. Pass ``cutoff`` when all rows share it, which is much cheaper."""
    if cutoff is None:
        return _compute_history_at_cutoffs(
            lookups,
            _build_payment_events(invoices.filter("fecha_pago_real IS NOT NULL")),
        )
    daily_summaries = _drop_tiebreak_ids(
        _aggregate_payment_events(
            _build_payment_events(invoices.filter(F.col("fecha_pago_real") <= cutoff))
        )
    )
    return _with_history_before_issue(
        lookups, daily_summaries, ["cliente_id"], "history"
    )


def with_payment_predictors(rows: DataFrame) -> DataFrame:
    """Derive the payment predictors from ``history`` and the invoice's ``monto``, then drop ``history``."""
    avg_amount_sql = "coalesce(try_divide(history.billed, history.paid), monto)"
    return with_sql(
        rows,
        num_facturas_prev="int(history.paid)",
        monto_promedio_hist=avg_amount_sql,
        ratio_monto=f"monto / greatest({avg_amount_sql}, 1)",
        mora_promedio_hist="coalesce(try_divide(history.late_days, history.paid), 0)",
        mora_ultimo_tramo="coalesce(double(history.newest_late), 0)",
        tasa_cumplimiento="coalesce(try_divide(history.punctual, history.paid), 1)",
        moras_consecutivas="int(history.paid - history.before_streak)",
    ).drop("history")


def _build_payment_events(paid_invoices: DataFrame) -> DataFrame:
    """Build each payment's incremental updates to its issue date's summary, effective from ``day``.

    An invoice leaves the late streak once it is paid and either it or a later invoice from that date is paid on time.
    """
    payments = paid_invoices.selectExpr(
        "cliente_id",
        "fecha_emision",
        "factura_id",
        "fecha_pago_real",
        "monto",
        "coalesce(dias_mora_real, 0) AS late",
        "if(dias_mora_real > 0, NULL, fecha_pago_real) AS overtaken",
    )
    payments_with_reset_date = RangeBlocks(
        payments, ["cliente_id", "fecha_emision"], ["factura_id"]
    ).scan(
        payments,
        lambda rows, window: rows.withColumn(
            "overtaken", F.min("overtaken").over(cumulative_frame(window))
        ),
        True,
    )
    streak_exit_date_sql = (
        "if(overtaken IS NULL, NULL, greatest(overtaken, fecha_pago_real))"
    )
    events = payments_with_reset_date.selectExpr(
        "*", f"stack(2, fecha_pago_real, 1, {streak_exit_date_sql}, 0) AS (day, paid)"
    )
    return events.filter("day IS NOT NULL")


def _aggregate_payment_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    return summarise(
        events,
        "cliente_id",
        "fecha_emision",
        *extra_keys,
        paid="sum(paid)",
        billed="sum(paid * monto)",
        late_days="sum(paid * late)",
        punctual="count_if(paid = 1 AND late = 0)",
        before_streak="count_if(paid = 0)",
        newest="max(struct(factura_id, late))",
    )


def _drop_tiebreak_ids(summaries: DataFrame) -> DataFrame:
    """Replace ``newest`` with ``newest_late``. The invoice ID is only needed to break ties within an issue date."""
    return with_sql(summaries, newest_late="newest.late").drop("newest")


def _accumulate_across_issue_dates(rows: DataFrame, window: WindowSpec) -> DataFrame:
    max_columns = ["complete_on"] if "complete_on" in rows.columns else []
    return scan_aggregates(
        rows,
        window,
        sums=_SUM_COLUMNS,
        maxima=max_columns,
        latest=["newest_late"],
        marks={"before_streak": "paid"},
    )


def _with_history_before_issue(
    lookups: DataFrame, summaries: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    history = state_as_of(
        lookups,
        summaries,
        keys,
        "fecha_emision",
        _accumulate_across_issue_dates,
        same_day=False,
    )
    return history.withColumn(output_column, F.struct(*_SUMMARY_COLUMNS)).drop(
        *_SUMMARY_COLUMNS
    )


def _compute_history_at_cutoffs(lookups: DataFrame, events: DataFrame) -> DataFrame:
    """Compute ``history`` for lookups with different cutoffs, without rescanning a client's full history per cutoff.

    Each issue date's summary has one version per payment date. From ``complete_on`` onward, no payments remain for that
    issue date or any earlier one, so a single cumulative row replaces them all. At any cutoff, a client's payment
    history is therefore one cumulative row plus the few issue dates with payments still pending.

    To limit skew, no window partition contains all of a client's (issue date, cutoff) pairs. Each covers one issue
    date, one cutoff, or only the issue dates, so a high-volume client is spread over as many tasks as it has dates.
    """
    issue_date_window = Window.partitionBy("cliente_id", "fecha_emision").orderBy("day")
    client_window = Window.partitionBy("cliente_id").orderBy("fecha_emision")
    running_summaries = scan_aggregates(
        _aggregate_payment_events(events, "day"),
        issue_date_window,
        sums=[*_SUM_COLUMNS, "before_streak"],
        maxima=["newest"],
    )
    versions = pin(
        _drop_tiebreak_ids(running_summaries).withColumn(
            "replaced_on", F.lead("day").over(issue_date_window)
        )
    )
    final_versions = versions.filter("replaced_on IS NULL").withColumn(
        "complete_on", F.max("day").over(client_window)
    )
    final_versions = final_versions.drop("day", "replaced_on")
    versions = versions.join(
        final_versions.select(*_ISSUE_DATE_KEYS, "complete_on"), _ISSUE_DATE_KEYS
    )
    cumulative_summaries = _accumulate_across_issue_dates(
        final_versions, client_window
    ).withColumns(
        {
            "day": F.col("complete_on"),
            "last": F.date_sub(F.lead("complete_on").over(client_window), 1),
        }
    )
    pending_summaries = with_sql(
        versions, last="date_sub(coalesce(replaced_on, complete_on), 1)"
    )
    cutoffs = lookups.select("cliente_id", "fecha_corte").distinct()
    summaries_at_cutoff = join_days_to_spans(
        cutoffs,
        union_by_name(cumulative_summaries, pending_summaries),
        ["cliente_id"],
        "fecha_corte",
        "day",
        "last",
    )

    issue_dates = lookups.select(_ISSUE_DATE_KEYS).distinct()
    final_history = lookups.join(
        _with_history_before_issue(
            issue_dates, final_versions, ["cliente_id"], "eventual"
        ),
        _ISSUE_DATE_KEYS,
    )
    complete_history = final_history.selectExpr(
        *lookups.columns, "if(complete_on > fecha_corte, NULL, eventual) AS complete"
    )
    combined_history = _with_history_before_issue(
        complete_history,
        summaries_at_cutoff.select(*LOOKUP_KEYS, *_SUMMARY_COLUMNS),
        ["cliente_id", "fecha_corte"],
        "partial",
    )
    return combined_history.selectExpr(
        *lookups.columns, "coalesce(complete, partial) AS history"
    )
