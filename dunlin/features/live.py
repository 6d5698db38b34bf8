"""Serving-time invoice predictors as of any cutoff date, computed from the operational tables.

These definitions intentionally differ from the training snapshots: client history extends to the cutoff rather than the
issue date, and any past dispute counts. The ``training_serving_skew`` job measures the difference.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.features.at_issue import (
    COLLECTION_COUNT_COLUMNS,
    COLLECTION_FEATURE_EXPRS,
    collection_step,
)
from dunlin.features.contact_state import with_contact_state
from dunlin.features.paid_history import (
    LOOKUP_KEYS,
    with_paid_summary,
    with_payment_predictors,
)
from dunlin.features.predictors import (
    SECTOR_ONE_HOT_EXPRS,
    select_client_attributes,
    with_derived_predictors,
)
from dunlin.functions.cutoff import is_issued
from dunlin.operators.frames import (
    join_lookup,
    get_shuffle_partitions,
    build_bloom_filter,
    union_by_name,
    summarise,
    run_concurrently,
    with_sql,
)
from dunlin.operators.spans import join_days_to_spans, state_as_of
from dunlin.sources.ledger import Ledger
from dunlin.sources.workspace import settle

_INVOICE_STATE_COLUMNS = (
    "num_gestiones_factura",
    "num_no_contesta_cons",
    "last_contact",
    "last_result",
    "ever_disputed",
    "furthest_commitment",
)
_CONTACT_PREDICTOR_EXPRS = {
    "dias_desde_ultima_gestion": "coalesce(datediff(fecha_corte, last_contact), -1)",
    "ultimo_resultado_enc": "concat('cod_', coalesce(string(last_result), 'nan'))",
    "tiene_disputa_activa": "ever_disputed",
    "tiene_promesa_activa": "if(furthest_commitment > fecha_corte, 1, 0)",
    "sin_gestion_previa": "int(num_gestiones_factura = 0)",
}


def get_invoices_at_cutoff(invoices: DataFrame, cut: date) -> DataFrame:
    """Return the invoices issued by the cutoff date, with ``fecha_corte`` set to that date."""
    return invoices.filter(is_issued(cut)).withColumn("fecha_corte", F.lit(cut))


def compute_live_features(
    wanted: DataFrame, ledger: Ledger, cut: date | None = None, few: bool = False
) -> DataFrame:
    """Add all predictors to invoice rows that have a ``fecha_corte``. Invoices of unknown clients are dropped.

    Pass ``cut`` when all rows share one cutoff date; otherwise materialize ``wanted`` with ``pin`` first. Set ``few``
    if the rows cover a small subset of the ledger's invoices; a Bloom filter then gives the same result more cheaply.
    """
    return _with_predictors(_with_base_features(wanted, ledger, cut, few))


def find_invoices_without_features(wanted: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the invoices whose live features cannot be computed, with the reason."""
    unmatched_invoices = wanted.join(clients, "cliente_id", "left_anti")
    return unmatched_invoices.selectExpr(
        "factura_id", "cliente_id", "fecha_corte", "'unknown_client' AS reason"
    )


def with_live_payment_features(
    wanted: DataFrame, invoices: DataFrame, clients: DataFrame, cut: date
) -> DataFrame:
    """Add only the payment predictors, at a single cutoff. Invoices of unknown clients are dropped."""
    lookups = (
        wanted.select(LOOKUP_KEYS).distinct().join(clients, "cliente_id", "left_semi")
    )
    return with_payment_predictors(
        wanted.join(with_paid_summary(lookups, invoices, cut), LOOKUP_KEYS)
    )


def with_live_collection_features(
    wanted: DataFrame, ledger: Ledger, cut: date
) -> DataFrame:
    """Add only the contact and promise predictors, at a single cutoff. Invoices of unknown clients are dropped."""
    client_history = _with_client_history(
        wanted.select(LOOKUP_KEYS).distinct(), ledger, cut
    )
    base_features = _with_invoice_state(wanted, ledger, cut).join(
        client_history, LOOKUP_KEYS
    )
    return with_sql(
        base_features, **_CONTACT_PREDICTOR_EXPRS, **COLLECTION_FEATURE_EXPRS
    )


def compute_client_behaviour(ledger: Ledger, cut: date) -> DataFrame:
    """Compute each client's payment, contact and promise predictors as for an invoice issued the day after cutoff."""
    lookups = ledger.clients.select(
        "cliente_id", F.date_add(F.lit(cut), 1), F.lit(cut)
    ).toDF(*LOOKUP_KEYS)
    base_features = _with_client_history(
        with_paid_summary(lookups, ledger.invoices, cut), ledger, cut
    )
    return with_sql(
        with_payment_predictors(with_sql(base_features, monto="0D")),
        **COLLECTION_FEATURE_EXPRS,
    )


def with_live_contact_features(wanted: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add only the predictors derived from the invoice's own contacts."""
    return with_sql(with_contact_state(wanted, contacts), **_CONTACT_PREDICTOR_EXPRS)


def compute_daily_features(ledger: Ledger, cut: date) -> DataFrame:
    """Compute all predictors per invoice and day, from issue through payment or the cutoff, whichever is earlier.

    There are three inputs: invoice state, client payment history and client collection history. Each is computed only
    for the dates on which it changes and joined to the invoice as one array, with at most one entry per date. The
    arrays are exploded into daily rows after the last shuffle.
    """
    invoice_spans = ledger.invoices.withColumn(
        "last_day", F.least("fecha_pago_real", F.lit(cut))
    )
    invoice_spans, issue_date_keys = (
        invoice_spans.filter("fecha_emision <= last_day"),
        LOOKUP_KEYS[:2],
    )
    invoice_changes, payment_changes = run_concurrently(
        invoice_spans.sparkSession,
        lambda: settle(
            invoice_spans.join(
                _collect_invoice_changes(invoice_spans, ledger), "factura_id"
            )
        ),
        lambda: settle(_collect_payment_changes(invoice_spans, ledger.invoices)),
    )
    # Set the partition count explicitly: exploding invoices into daily rows costs far more than their size suggests.
    joined_changes = invoice_changes.repartition(
        get_shuffle_partitions(invoice_spans.sparkSession), *issue_date_keys
    ).join(payment_changes, issue_date_keys)
    return _with_predictors(
        _expand_to_daily_rows(
            joined_changes.join(
                _collect_collection_changes(invoice_spans, ledger), issue_date_keys
            )
        )
    )


def _collect_invoice_changes(invoice_spans: DataFrame, ledger: Ledger) -> DataFrame:
    """Collect each invoice's state at issue and after each contact or promise date into the ``own`` array."""
    change_dates = union_by_name(
        invoice_spans.selectExpr("factura_id", "fecha_emision AS fecha_corte"),
        ledger.contacts.selectExpr("factura_id", "fecha_gestion AS fecha_corte"),
        ledger.promises.selectExpr("factura_id", "fecha_promesa AS fecha_corte"),
    )
    states = with_contact_state(
        change_dates.distinct(),
        ledger.contacts,
        _get_active_promises(invoice_spans, ledger),
    )
    return summarise(
        states, "factura_id", own=_collect_by_date_sql(*_INVOICE_STATE_COLUMNS)
    )


def _collect_payment_changes(
    invoice_spans: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Collect ``payments`` per client and issue date: the history at issue and after each older invoice is paid."""
    spans = _get_client_issue_dates(invoice_spans)
    paid_invoices = invoices.filter("fecha_pago_real IS NOT NULL").withColumnRenamed(
        "fecha_pago_real", "fecha_corte"
    )
    payment_dates = summarise(
        paid_invoices, "cliente_id", "fecha_corte", oldest="min(fecha_emision)"
    )
    payments_in_span = join_days_to_spans(
        payment_dates, spans, ["cliente_id"], "fecha_corte", "fecha_emision", "last_day"
    )
    lookups = union_by_name(
        with_sql(spans, fecha_corte="fecha_emision").select(LOOKUP_KEYS),
        payments_in_span.filter(
            "oldest < fecha_emision AND fecha_emision < fecha_corte"
        ).select(LOOKUP_KEYS),
    )
    return summarise(
        with_paid_summary(settle(lookups), invoices),
        *LOOKUP_KEYS[:2],
        payments=_collect_by_date_sql("history"),
    )


def _collect_collection_changes(invoice_spans: DataFrame, ledger: Ledger) -> DataFrame:
    """Per known client and issue date, return attributes and the ``collections`` counts while its invoices are open."""
    initial_events = ledger.clients.selectExpr(
        "cliente_id", "date(NULL) AS fecha_corte"
    )
    events = union_by_name(
        initial_events, _build_collection_events(ledger.contacts, ledger.promises)
    )
    daily_counts = summarise(
        events,
        "cliente_id",
        "fecha_corte",
        **{name: f"sum({name})" for name in COLLECTION_COUNT_COLUMNS},
    )
    running_counts = collection_step(
        daily_counts, Window.partitionBy("cliente_id").orderBy("fecha_corte")
    )
    collection_history = summarise(
        running_counts,
        "cliente_id",
        collections=_collect_by_date_sql(*COLLECTION_COUNT_COLUMNS),
    )
    known_clients = collection_history.join(
        select_client_attributes(ledger.clients), "cliente_id"
    )
    first_index_sql, last_index_sql = (
        _count_changes_as_of_sql("collections", day)
        for day in ("fecha_emision", "last_day")
    )
    spans = with_sql(
        join_lookup(
            _get_client_issue_dates(invoice_spans),
            known_clients,
            "cliente_id",
            how="inner",
        ),
        first=first_index_sql,
    )
    return with_sql(
        spans, collections=f"slice(collections, first, {last_index_sql} - first + 1)"
    ).drop("first", "last_day")


def _get_client_issue_dates(invoice_spans: DataFrame) -> DataFrame:
    return summarise(invoice_spans, *LOOKUP_KEYS[:2], last_day="max(last_day)")


def _collect_by_date_sql(*columns: str) -> str:
    return f"sort_array(collect_list(struct(fecha_corte, {', '.join(columns)})))"


def _count_changes_as_of_sql(array_column: str, day: str) -> str:
    """Return SQL that counts the array's changes dated on or before ``day``. Changes with a null date always count."""
    return f"size(filter({array_column}.fecha_corte, changed -> changed IS NULL OR changed <= {day}))"


def _expand_to_daily_rows(invoice_spans: DataFrame) -> DataFrame:
    """Explode each invoice into one row per day of its span, forward-filling values from its three change arrays."""
    array_columns = ("own", "payments", "collections")
    change_dates_sql = (
        f"concat({', '.join(f'{column}.fecha_corte' for column in array_columns)})"
    )
    dates_in_span_sql = (
        f"filter({change_dates_sql}, day -> day > fecha_emision AND day <= last_day)"
    )
    invoices_with_starts = with_sql(
        invoice_spans,
        starts=f"sort_array(array_union(array(fecha_emision), {dates_in_span_sql}))",
    )
    latest_values_sql = ", ".join(
        f"element_at({column}, {_count_changes_as_of_sql(column, 'start')}) AS {column}"
        for column in array_columns
    )
    interval_sql = f"struct(start, nvl(date_sub(get(starts, place + 1), 1), last_day) AS stop, {latest_values_sql})"
    static_columns = invoice_spans.drop(*array_columns).columns
    intervals = invoices_with_starts.selectExpr(
        *static_columns, f"inline(transform(starts, (start, place) -> {interval_sql}))"
    )
    return intervals.selectExpr(
        *static_columns,
        *(f"own.{name}" for name in _INVOICE_STATE_COLUMNS),
        "payments.history",
        *(f"collections.{name}" for name in COLLECTION_COUNT_COLUMNS),
        "explode(sequence(start, stop)) AS fecha_corte",
    )


def _with_base_features(
    wanted: DataFrame, ledger: Ledger, cut: date | None, few: bool
) -> DataFrame:
    """Add invoice state and client history. The join key includes the issue date to reduce skew from large clients."""
    invoice_state, payment_history = run_concurrently(
        wanted.sparkSession,
        lambda: _with_invoice_state(wanted, ledger, cut, few),
        lambda: with_paid_summary(
            wanted.select(LOOKUP_KEYS).distinct(), ledger.invoices, cut
        ),
    )
    if cut:
        return invoice_state.join(
            _with_client_history(payment_history, ledger, cut), LOOKUP_KEYS
        )
    # With many cutoffs, a client has a row per (issue date, cutoff) pair, so run the window over distinct cutoffs only.
    client_cutoffs = wanted.select("cliente_id", "fecha_corte").distinct()
    return invoice_state.join(
        payment_history.join(
            _with_client_history(client_cutoffs, ledger, cut), client_cutoffs.columns
        ),
        LOOKUP_KEYS,
    )


def _with_invoice_state(
    wanted: DataFrame, ledger: Ledger, cut: date | None, few: bool = False
) -> DataFrame:
    contacts = (
        ledger.contacts
        if cut is None
        else ledger.contacts.filter(F.col("fecha_gestion") <= cut)
    )
    invoice_filter = build_bloom_filter(wanted.select("factura_id")) if few else None
    return with_contact_state(
        wanted, contacts, _get_active_promises(wanted, ledger), asked=invoice_filter
    )


def _get_active_promises(invoices: DataFrame, ledger: Ledger) -> DataFrame:
    active_promises = ledger.promises.filter(
        "estado_promesa = 'activa' AND NOT se_cumplio"
    )
    return active_promises.join(invoices, ["factura_id", "cliente_id"], "left_semi")


def _with_client_history(
    asks: DataFrame, ledger: Ledger, cut: date | None
) -> DataFrame:
    events = _build_collection_events(ledger.contacts, ledger.promises)
    if cut is not None:
        events = events.filter(F.col("fecha_corte") <= cut).withColumn(
            "fecha_corte", F.lit(cut)
        )
    daily_counts = summarise(
        events,
        "cliente_id",
        "fecha_corte",
        **{name: f"sum({name})" for name in COLLECTION_COUNT_COLUMNS},
    )
    running_counts = state_as_of(
        asks, daily_counts, ["cliente_id"], "fecha_corte", collection_step
    )
    return running_counts.join(select_client_attributes(ledger.clients), "cliente_id")


def _build_collection_events(contacts: DataFrame, promises: DataFrame) -> DataFrame:
    created_event_sql = "fecha_promesa, 1, 0, 0"
    resolved_event_sql = (
        "greatest(fecha_promesa, fecha_compromiso), 0, 1, int(se_cumplio)"
    )
    return union_by_name(
        contacts.selectExpr(
            "cliente_id",
            "fecha_gestion AS fecha_corte",
            "1 AS contacted",
            "int(contacto_exitoso) AS reached",
        ),
        promises.selectExpr(
            "cliente_id",
            f"stack(2, {created_event_sql}, {resolved_event_sql}) AS (fecha_corte, promised, resolved, kept)",
        ),
    )


def _with_predictors(base_features: DataFrame) -> DataFrame:
    base_predictors = with_sql(
        with_payment_predictors(base_features),
        dias_transcurridos_corte="datediff(fecha_corte, fecha_emision)",
        dias_hasta_vence="datediff(fecha_vencimiento, fecha_corte)",
        **_CONTACT_PREDICTOR_EXPRS,
        **COLLECTION_FEATURE_EXPRS,
        **SECTOR_ONE_HOT_EXPRS,
    )
    return with_derived_predictors(base_predictors)
