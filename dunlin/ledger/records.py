"""Batch validation of requests that create invoices, contacts and promises, and their conversion to table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.catalogs import PROMISE_RESULT, PROMISE_STATES
from dunlin.errors import DataQualityError
from dunlin.functions.common import to_sql_list
from dunlin.ledger.replay import GENERATED_INVOICE_PREFIX
from dunlin.ledger.rules import (
    INVOICE_CHANGE_RULES,
    IS_ACCEPTED,
    build_outcome_sql,
    with_invoice_struct,
    with_request_struct,
)
from dunlin.operators.frames import (
    join_lookup,
    narrowed,
    union_by_name,
    summarise,
    with_sql,
)
from dunlin.operators.ordered import with_running_totals, with_row_number
from dunlin.sources.workspace import pin

CONTACT_ID_PREFIX = "GESAPP"
PROMISE_ID_PREFIX = "PROAPP"

# Contact columns taken directly from the request.
CONTACT_FIELDS = (
    "fecha_gestion",
    "canal",
    "contacto_exitoso",
    "resultado",
    "motivo_no_pago",
    "observacion",
)

# Column updates that settle an active promise, given a payment dated ``paid_on`` and recorded at ``booked_at``.
SETTLEMENT_EXPRS = {
    "se_cumplio": "paid_on <= fecha_compromiso",
    "estado_promesa": "if(paid_on <= fecha_compromiso, 'cumplida', 'incumplida')",
    "updated_at": "booked_at",
}

_INVOICE_CHECKS = INVOICE_CHANGE_RULES["crear_factura"].checks | {
    "duplicate_id": "taken"
}
_PROMISE_CHECKS = {
    "unknown_contact": "contact IS NULL",
    "not_a_promise": f"contact.resultado != '{PROMISE_RESULT}'",
    "duplicate": "taken",
    "bad_date": "request.fecha_compromiso < contact.fecha_gestion",
}
_PROMISE_UPDATE_CHECKS = {
    "unknown_promise": "promise_known IS NULL OR entered_by > solicitud_id",
    "bad_state": f"request.estado_promesa NOT IN {to_sql_list(PROMISE_STATES)}",
}


def with_sequential_id(
    validated: DataFrame, prefix: str, table: DataFrame, key: str
) -> DataFrame:
    """Assign a sequential ``key`` to accepted requests in order, continuing from the row count of ``table``.

    The input must be materialized, and so is the result. Raises ``DataQualityError`` if a generated id already exists
    in ``table``, which can only happen if the table used a different numbering scheme.
    """
    numbered = with_row_number(validated.filter(IS_ACCEPTED), ["solicitud_id"])
    id_sql = _format_id_sql(prefix, f"posicion + {table.count()}")
    accepted = numbered.selectExpr(*validated.columns, f"{id_sql} AS {key}")
    with_ids = pin(union_by_name(accepted, validated.filter(f"NOT {IS_ACCEPTED}")))
    if (
        collision := table.filter(F.col(key).startswith(prefix))
        .join(with_ids, key, "left_semi")
        .first()
    ):
        raise DataQualityError(f"The next {key}, {collision[key]}, is already in use")
    return with_ids


def validate_contact_requests(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each contact request with its ``outcome`` and the new contact's columns, except the id."""
    return with_invoice_struct(requests, invoices).selectExpr(
        "solicitud_id",
        "request",
        "invoice",
        "factura_id",
        "invoice.cliente_id",
        f"{build_outcome_sql(INVOICE_CHANGE_RULES['crear_gestion'].checks)} AS outcome",
        *(f"request.{name}" for name in CONTACT_FIELDS),
        "greatest(datediff(request.fecha_gestion, invoice.fecha_vencimiento), 0) AS dias_mora_en_gestion",
        "enviada_at AS created_at",
    )


def validate_promises_against_tables(
    requests: DataFrame, contacts: DataFrame, promises: DataFrame
) -> DataFrame:
    """Validate promise requests against the tables only, and add the new promise's columns, except the id."""
    contacts, promises = (
        narrowed(table, requests.select("body.gestion_id"))
        for table in (contacts, promises)
    )
    contact_lookup = contacts.selectExpr(
        "gestion_id",
        "struct(factura_id, cliente_id, fecha_gestion, resultado) AS contact",
    )
    keyed_requests = with_sql(
        with_request_struct(requests), gestion_id="body.gestion_id"
    )
    contacts_with_promise = promises.selectExpr(
        "gestion_id", "true AS taken"
    ).distinct()
    return join_lookup(
        join_lookup(keyed_requests, contact_lookup, "gestion_id"),
        contacts_with_promise,
        "gestion_id",
    ).selectExpr(
        "solicitud_id",
        "request",
        "contact",
        "taken",
        "gestion_id",
        "contact.factura_id",
        "contact.cliente_id",
        f"{build_outcome_sql(_PROMISE_CHECKS)} AS outcome",
        "contact.fecha_gestion AS fecha_promesa",
        "request.fecha_compromiso",
        "false AS se_cumplio",
        "'activa' AS estado_promesa",
        "enviada_at AS updated_at",
    )


def validate_promise_requests(
    requests: DataFrame, contacts: DataFrame, promises: DataFrame
) -> DataFrame:
    """Run ``validate_promises_against_tables``, then mark requests after a contact's first accepted one as duplicates."""
    prevalidated = pin(validate_promises_against_tables(requests, contacts, promises))
    return _revalidate_with_claimed_keys(
        prevalidated, prevalidated.filter(IS_ACCEPTED), "gestion_id", _PROMISE_CHECKS
    )


def validate_promise_updates(requests: DataFrame, promises: DataFrame) -> DataFrame:
    """Return each update with its ``outcome`` and new values. Promises created by later requests count as unknown."""
    entered_by = (
        "entered_by"
        if "entered_by" in promises.columns
        else "bigint(NULL) AS entered_by"
    )
    known_promises = promises.selectExpr(
        "promesa_id AS recurso_id", "true AS promise_known", entered_by
    )
    return join_lookup(
        with_request_struct(requests), known_promises, "recurso_id"
    ).selectExpr(
        "solicitud_id",
        f"{build_outcome_sql(_PROMISE_UPDATE_CHECKS)} AS outcome",
        "recurso_id AS promesa_id",
        "body.estado_promesa",
        "coalesce(body.se_cumplio, body.estado_promesa = 'cumplida') AS se_cumplio",
        "enviada_at AS updated_at",
    )


def validate_invoice_requests(
    requests: DataFrame, invoices: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return each creation request with its ``outcome`` and its explicit or generated id in ``request.target``.

    An id that is already in use is rejected, whether explicit or generated. A rejection renumbers the later requests,
    so in that rare case validation repeats until the outcomes converge. The result is materialized.
    """
    prevalidated = pin(_validate_invoices_against_tables(requests, invoices, clients))
    explicit_id_requests = prevalidated.filter(f"{IS_ACCEPTED} AND target IS NOT NULL")
    validated = pin(
        _revalidate_with_claimed_keys(
            with_sql(prevalidated, in_ledger="taken"),
            explicit_id_requests,
            "target",
            _INVOICE_CHECKS,
        )
    )
    invoice_count = invoices.count()
    prefixed_invoices = invoices.filter(
        F.col("factura_id").startswith(GENERATED_INVOICE_PREFIX)
    )
    while True:
        validated = pin(
            _revalidate_with_generated_ids(validated, invoice_count, prefixed_invoices)
        )
        if validated.filter(f"was_accepted != ({IS_ACCEPTED})").isEmpty():
            return validated.withColumn(
                "request", F.col("request").withField("target", F.col("wanted"))
            )


def _revalidate_with_generated_ids(
    validated: DataFrame, invoice_count: int, prefixed_invoices: DataFrame
) -> DataFrame:
    """Revalidate each request, assuming the current outcomes of all earlier requests are correct."""
    previous_outcomes = validated.selectExpr(
        "solicitud_id",
        "request",
        "target",
        "in_ledger",
        f"{IS_ACCEPTED} AS was_accepted",
    )
    count_exprs = {
        "accepted": F.expr("int(was_accepted)"),
        "named": F.expr("int(was_accepted AND target IS NOT NULL)"),
    }
    generated_id_sql = _format_id_sql(
        GENERATED_INVOICE_PREFIX, f"{invoice_count} + accepted + int(NOT was_accepted)"
    )
    with_counts = with_running_totals(
        previous_outcomes, [], ["solicitud_id"], **count_exprs
    )
    with_candidate_ids = pin(
        with_sql(with_counts, wanted=f"coalesce(target, {generated_id_sql})")
    )
    first_claims = summarise(
        with_candidate_ids.filter("was_accepted"),
        "wanted",
        claimed_by="min(solicitud_id)",
    )
    existing_ids = prefixed_invoices.selectExpr(
        "factura_id AS wanted", "true AS is_stored"
    )
    with_collisions = with_sql(
        join_lookup(
            join_lookup(with_candidate_ids, first_claims, "wanted"),
            existing_ids,
            "wanted",
        ),
        taken="in_ledger OR is_stored OR claimed_by < solicitud_id",
    )
    # Rejections do not advance the sequence, so generated ids collide until a request with an explicit id is accepted.
    first_collisions = summarise(
        with_collisions.filter("taken AND target IS NULL"),
        "named",
        stalled_from="min(solicitud_id)",
    )
    is_blocked = "target IS NULL AND solicitud_id > stalled_from"
    with_propagated_collisions = with_sql(
        join_lookup(with_collisions, first_collisions, "named"),
        taken=f"taken OR ({is_blocked})",
    )
    return with_sql(
        with_propagated_collisions, outcome=build_outcome_sql(_INVOICE_CHECKS)
    )


def _format_id_sql(prefix: str, number_sql: str) -> str:
    return f"format_string('{prefix}%06d', {number_sql})"


def _validate_invoices_against_tables(
    requests: DataFrame, invoices: DataFrame, clients: DataFrame
) -> DataFrame:
    keyed_requests = with_sql(
        requests, cliente_id="body.cliente_id", target="nullif(body.factura_id, '')"
    )
    known_clients = narrowed(
        clients.selectExpr("cliente_id", "true AS client_known"),
        keyed_requests.select("cliente_id"),
    )
    existing_ids = narrowed(
        invoices.selectExpr("factura_id AS target", "true AS taken"),
        keyed_requests.select("target"),
    )
    enriched = join_lookup(
        join_lookup(keyed_requests, known_clients, "cliente_id"), existing_ids, "target"
    )
    return with_request_struct(enriched, "target", "client_known").selectExpr(
        "solicitud_id",
        "request",
        "target",
        "taken",
        f"{build_outcome_sql(_INVOICE_CHECKS)} AS outcome",
    )


def _revalidate_with_claimed_keys(
    requests: DataFrame, claims: DataFrame, key: str, checks: dict[str, str]
) -> DataFrame:
    """Revalidate requests, also treating a key as ``taken`` if an earlier request in the batch claimed it."""
    with_first_claim = join_lookup(
        requests, summarise(claims, key, claimed_by="min(solicitud_id)"), key
    )
    return with_sql(
        with_sql(with_first_claim, taken="taken OR claimed_by < solicitud_id"),
        outcome=build_outcome_sql(checks),
    )
