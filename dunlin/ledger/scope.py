"""Find the invoices that accepted requests make stale.

A request affects its target invoice. It also affects every invoice its client has at that point, because payments,
contacts and promises are part of the client's history. The exception is creating or editing an invoice that is unpaid
both before and after the request. To avoid a many-to-many join between requests and invoices, requests are aggregated
once per client and each invoice takes the aggregate.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from dunlin.ledger.closing import LedgerUpdateResult
from dunlin.operators.frames import (
    join_lookup,
    narrowed,
    union_by_name,
    summarise,
    run_concurrently,
    with_sql,
)
from dunlin.operators.ordered import RangeBlocks, scan_aggregates
from dunlin.sources.workspace import pin

# Aggregations over the requests that affect an invoice. ``newest`` holds the highest request id and its target invoice.
_SCOPE_AGG_EXPRS = {
    "n_eventos": "sum(n_eventos)",
    "enviada_at": "max(enviada_at)",
    "newest": "max(newest)",
}


def affected_invoices(
    ledger_update: LedgerUpdateResult, previous_invoices_df: DataFrame
) -> DataFrame:
    """Return one row per affected ``factura_id``. The result is materialized.

    Each row has the event count ``n_eventos``, the latest ``enviada_at`` and the ``newest`` event.
    """
    event_tasks = (
        lambda: _get_invoice_change_events(ledger_update, previous_invoices_df),
        lambda: _get_promise_change_events(ledger_update.promise_versions),
    )
    events_df = union_by_name(
        *run_concurrently(previous_invoices_df.sparkSession, *event_tasks)
    ).distinct()
    events_df = pin(
        with_sql(events_df, n_eventos="1L", newest="struct(solicitud_id, factura_id)")
    )
    invoices_df = ledger_update.ledger.invoices.select("factura_id", "cliente_id")
    creations_df = events_df.filter("creates").select("factura_id", "solicitud_id")
    return merge_scopes(
        _find_affected_via_client(events_df, invoices_df, creations_df),
        _find_directly_affected(events_df, invoices_df, creations_df),
    )


def merge_scopes(*scopes: DataFrame) -> DataFrame:
    """Merge the affected invoices of different requests into one row per invoice. The result is materialized."""
    return pin(
        summarise(
            union_by_name(
                *(scope.select("factura_id", *_SCOPE_AGG_EXPRS) for scope in scopes)
            ),
            "factura_id",
            **_SCOPE_AGG_EXPRS
        )
    )


def _get_invoice_change_events(
    ledger_update: LedgerUpdateResult, previous_invoices_df: DataFrame
) -> DataFrame:
    """Return invoice requests, with ``cliente_id`` set if they affect all of a client's invoices and null otherwise."""
    events_df = ledger_update.invoice_events.selectExpr(
        "solicitud_id",
        "factura_id",
        "event.tipo",
        "event.enviada_at",
        """CASE WHEN coalesce(event.fecha_pago, event.fecha_pago_real) IS NOT NULL THEN true
            WHEN event.tipo = 'editar_factura' AND array_contains(event.nulled, 'fecha_pago_real') THEN false
            END AS paid""",
    )

    def forward_fill_paid_status(df: DataFrame, window: WindowSpec) -> DataFrame:
        return scan_aggregates(df, window, latest=["paid"]).withColumn(
            "was_paid", F.lag("paid").over(window)
        )

    initially_paid_df = narrowed(
        previous_invoices_df, events_df.select("factura_id")
    ).filter("fecha_pago_real IS NOT NULL")
    invoice_clients_df = ledger_update.changes.invoices.select(
        "factura_id", "cliente_id"
    )
    invoice_clients_df = invoice_clients_df.join(
        initially_paid_df.selectExpr("factura_id", "true AS came_paid"),
        "factura_id",
        "left",
    )
    paid_status_df = RangeBlocks(events_df, ["factura_id"], ["solicitud_id"]).scan(
        events_df, forward_fill_paid_status
    )
    return join_lookup(paid_status_df, invoice_clients_df, "factura_id").selectExpr(
        "solicitud_id",
        "enviada_at",
        "factura_id",
        "if(tipo = 'crear_gestion' OR paid OR nvl(was_paid, came_paid), cliente_id, NULL) AS cliente_id",
        "tipo = 'crear_factura' AS creates",
    )


def _get_promise_change_events(versions_df: DataFrame) -> DataFrame:
    """Return requests that create, update or settle a promise. A promise's client may differ from its invoice's."""
    sequenced_df = RangeBlocks(versions_df, ["promesa_id"], ["turn"]).scan(
        versions_df,
        lambda df, window: df.withColumn("next_turn", F.lag("turn").over(window)),
        descending=True,
    )
    settled_df = sequenced_df.filter(
        "estado_promesa = 'activa' AND paid_by IS NOT NULL AND (next_turn < paid_by) IS NOT TRUE"
    )
    common_cols = ("factura_id", "cliente_id", "false AS creates")
    return union_by_name(
        versions_df.filter("turn IS NOT NULL").selectExpr(
            "turn AS solicitud_id", "updated_at AS enviada_at", *common_cols
        ),
        settled_df.selectExpr(
            "paid_by AS solicitud_id", "booked_at AS enviada_at", *common_cols
        ),
    )


def _find_affected_via_client(
    events_df: DataFrame, invoices_df: DataFrame, creations_df: DataFrame
) -> DataFrame:
    """Aggregate client events per invoice: all of them for an existing invoice, from creation onward for a new one."""
    client_events_df = events_df.filter("cliente_id IS NOT NULL").drop("factura_id")
    client_invoices_df = narrowed(invoices_df, client_events_df.select("cliente_id"))
    client_totals_df = summarise(client_events_df, "cliente_id", **_SCOPE_AGG_EXPRS)
    existing_invoices_df = join_lookup(
        client_invoices_df.join(creations_df, "factura_id", "left_anti"),
        client_totals_df,
        "cliente_id",
    )
    timeline_df = pin(
        union_by_name(
            client_events_df, client_invoices_df.join(creations_df, "factura_id")
        )
    )
    # A new invoice's row has a null `creates`, so it sorts just before the request that created it.
    running_totals_df = RangeBlocks(
        timeline_df, ["cliente_id"], ["solicitud_id", "creates"]
    ).scan(
        timeline_df,
        lambda df, window: scan_aggregates(
            df, window, ["n_eventos"], ["enviada_at", "newest"]
        ),
        descending=True,
    )
    return union_by_name(existing_invoices_df, running_totals_df).filter(
        "factura_id IS NOT NULL AND n_eventos > 0"
    )


def _find_directly_affected(
    events_df: DataFrame, invoices_df: DataFrame, creations_df: DataFrame
) -> DataFrame:
    """Attribute each request to its target invoice, unless it was already counted through the client."""
    target_invoices_df = narrowed(
        invoices_df, events_df.select("factura_id")
    ).withColumnRenamed("cliente_id", "owner")
    lookup_df = target_invoices_df.join(
        creations_df.withColumnRenamed("solicitud_id", "born"), "factura_id", "left"
    )
    counted_via_client = (
        "bool_or(cliente_id <=> owner AND (solicitud_id < born) IS NOT TRUE)"
    )
    requests_df = summarise(
        join_lookup(events_df, lookup_df, "factura_id", how="inner"),
        "factura_id",
        *_SCOPE_AGG_EXPRS,
        reached=counted_via_client
    )
    return requests_df.filter("NOT reached")
