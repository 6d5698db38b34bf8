"""An invoice's collection state as of a cutoff date, derived from its own contacts and promises."""

from pyspark.sql import DataFrame, WindowSpec

from dunlin.catalogs import DISPUTE_RESULT, NO_CONTACT_RESULTS, RESULT_CODES
from dunlin.functions.common import to_sql_list
from dunlin.operators.frames import KeyFilter, union_by_name, with_sql
from dunlin.operators.ordered import RangeBlocks, scan_aggregates, scan_top_k
from dunlin.sources.workspace import pin

_ORDER_COLUMNS = ("fecha_corte", "is_cut", "record_id")
_UNKNOWN_RESULT_CODE = -1


def with_contact_state(
    cutoffs: DataFrame,
    contacts: DataFrame,
    promises: DataFrame | None = None,
    invoices: DataFrame | None = None,
    asked: KeyFilter | None = None,
) -> DataFrame:
    """Add the invoice's end-of-day collection state to each (``factura_id``, ``fecha_corte``) row.

    Columns derived from contacts, ordered by date and ID:

    - ``num_gestiones_factura`` and ``num_no_contesta_cons``: the contact count and the current unanswered streak
    - ``last_contact`` and ``previous_contact``: the dates of the two most recent contacts
    - ``last_result``: the latest result code; null if there is no contact or the result is not in the catalog
    - ``ever_disputed`` and ``still_disputed``: whether any contact, or the last successful one, was a dispute

    From promises: ``latest_commitment`` is the newest one's commitment date and ``furthest_commitment`` the maximum.

    Cutoff rows that represent a contact may include its ID as ``record_id``; ``num_corte`` numbers those rows from 1.
    If ``invoices`` is given, its columns are joined in and cutoff rows without a matching invoice are dropped.

    Events and cutoffs are sorted together once, so the cost does not depend on the number of cutoff-event pairs. If the
    cutoffs cover a small subset of invoices, pass their key filter as ``asked`` to drop other events before the sort.
    """
    events = _build_contact_events(contacts)
    if promises is not None:
        events = union_by_name(events, _build_promise_events(promises))
    if asked:
        events = pin(asked(events))
    events = with_sql(events, is_cut="false", furthest_commitment="latest_commitment")
    timeline = with_sql(
        union_by_name(with_sql(cutoffs, is_cut="true"), events),
        num_corte="int(is_cut AND record_id IS NOT NULL)",
    )
    blocks = RangeBlocks(events, ["factura_id"], _ORDER_COLUMNS)
    states = with_sql(
        blocks.scan(timeline, _contact_scan_step).filter("is_cut"),
        num_corte="if(record_id IS NULL, 0, int(num_corte))",
        num_gestiones_factura="int(num_gestiones_factura)",
        num_no_contesta_cons="int(num_gestiones_factura - last_answered)",
        last_result=f"nullif(last_result, {_UNKNOWN_RESULT_CODE})",
        ever_disputed="coalesce(ever_disputed, 0)",
        still_disputed="coalesce(still_disputed, 0)",
    ).drop("is_cut", "record_id", "last_answered")
    return states if invoices is None else blocks.join(states, invoices)


def _build_contact_events(contacts: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{result}' THEN {code}" for result, code in RESULT_CODES.items()
    )
    is_disputed_sql = f"int(resultado = '{DISPUTE_RESULT}')"
    return contacts.selectExpr(
        "factura_id",
        "fecha_gestion AS fecha_corte",
        "gestion_id AS record_id",
        "1 AS num_gestiones_factura",
        f"int(resultado NOT IN {to_sql_list(NO_CONTACT_RESULTS)}) AS last_answered",
        f"CASE resultado {when_clauses} ELSE {_UNKNOWN_RESULT_CODE} END AS last_result",
        f"{is_disputed_sql} AS ever_disputed",
        f"if(contacto_exitoso, {is_disputed_sql}, NULL) AS still_disputed",
        "fecha_gestion AS last_contact",
        "date(NULL) AS previous_contact",
        "date(NULL) AS latest_commitment",
    )


def _build_promise_events(promises: DataFrame) -> DataFrame:
    return promises.selectExpr(
        "factura_id",
        "fecha_promesa AS fecha_corte",
        "promesa_id AS record_id",
        "fecha_compromiso AS latest_commitment",
    )


def _contact_scan_step(rows: DataFrame, window: WindowSpec) -> DataFrame:
    running_aggregates = scan_aggregates(
        rows,
        window,
        sums=["num_gestiones_factura", "num_corte"],
        maxima=["ever_disputed", "furthest_commitment"],
        latest=["last_result", "still_disputed", "latest_commitment"],
        marks={"last_answered": "num_gestiones_factura"},
    )
    return scan_top_k(running_aggregates, window, ["last_contact", "previous_contact"])
