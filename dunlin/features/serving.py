"""Feature serving for scoring requests: use the training snapshot for the date if one exists, else compute live."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.features.live import compute_live_features
from dunlin.features.predictors import PREDICTORS, prepare_snapshots
from dunlin.features.snapshots import snapshots_at
from dunlin.functions.common import first_match, to_utc_date
from dunlin.operators.frames import join_lookup, narrowed, run_concurrently
from dunlin.sources.ledger import Ledger
from dunlin.sources.workspace import pin

SOURCE_SNAPSHOT = "prepared_features_snapshot"
SOURCE_LEDGER = "operational_db"
FEATURE_LOOKUP_KEYS = ["factura_id", "fecha_corte", "feature_source"]


def route_requests(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Set ``feature_source`` on each parsed scoring request and materialize the result.

    For requests that cannot be scored, the column holds the rejection reason instead.
    """
    request_df = requests.select(
        "solicitud_id",
        "bien_formada",
        "body.factura_id",
        "body.use_prepared_snapshot",
        F.when(
            F.col("bien_formada"),
            F.coalesce("body.fecha_corte", to_utc_date("enviada_at")),
        ).alias("fecha_corte"),
    )
    invoices, contacts = (
        narrowed(table, request_df.select("factura_id"))
        for table in (ledger.invoices, ledger.contacts)
    )
    contact_dates = contacts.selectExpr(
        "factura_id", "fecha_gestion AS fecha_corte", "true AS contacted"
    )
    request_df = join_lookup(request_df, invoices, "factura_id")
    request_df = join_lookup(
        request_df,
        ledger.clients.selectExpr("cliente_id", "true AS client_known"),
        "cliente_id",
    )
    request_df = join_lookup(
        request_df, contact_dates.distinct(), "factura_id", "fecha_corte"
    )
    routing_rules = {
        "malformed": "NOT bien_formada",
        "unknown_invoice": "fecha_emision IS NULL",
        "cut_before_issue": "fecha_corte < fecha_emision",
        SOURCE_SNAPSHOT: "use_prepared_snapshot IS NOT FALSE AND (contacted OR fecha_corte = fecha_emision)",
        "unknown_client": "client_known IS NULL",
    }
    source = first_match(
        ((F.expr(condition), name) for name, condition in routing_rules.items()),
        SOURCE_LEDGER,
    )
    return pin(
        request_df.select(
            "solicitud_id",
            "fecha_corte",
            source.alias("feature_source"),
            *ledger.invoices.columns
        )
    )


def get_serving_features(routed_requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Return invoice columns and predictors for each distinct invoice, cutoff and source among valid requests."""
    valid_requests = routed_requests.filter(
        F.col("feature_source").isin(SOURCE_SNAPSHOT, SOURCE_LEDGER)
    )
    lookups = pin(valid_requests.drop("solicitud_id").distinct())
    ledger_subset = ledger.around(lookups)
    source = F.col("feature_source")
    snapshots, live_features = run_concurrently(
        routed_requests.sparkSession,
        lambda: snapshots_at(
            lookups.filter(source == SOURCE_SNAPSHOT).select(FEATURE_LOOKUP_KEYS),
            ledger_subset,
            whole=ledger,
            few=True,
        ),
        lambda: compute_live_features(
            lookups.filter(source == SOURCE_LEDGER), ledger_subset, few=True
        ),
    )
    columns = dict.fromkeys([*lookups.columns, *PREDICTORS])
    return (
        prepare_snapshots(snapshots)
        .selectExpr(*columns)
        .unionByName(live_features.selectExpr(*columns))
    )
