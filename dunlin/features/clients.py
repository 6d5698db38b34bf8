"""Client-level behavioural features, used as input for clustering and rating."""

from pyspark.sql import DataFrame

from dunlin.catalogs import SECTORS
from dunlin.features.predictors import decode_sector_sql
from dunlin.operators.frames import summarise, with_sql
from dunlin.operators.quantiles import exact_quantiles, value_counts
from dunlin.sources.workspace import pin

# Numeric columns are aggregated by mean and max, counts by sum and mean, and rates and flags by mean.
_NUMERIC_COLUMNS = (
    "monto",
    "condicion_dias",
    "antiguedad_meses",
    "mora_promedio_hist",
    "mora_ultimo_tramo",
    "monto_promedio_hist",
    "ratio_monto",
    "dias_desde_ultima_gestion",
    "dias_hasta_vence",
    "dias_mora_observable",
    "dias_hasta_vence_pos",
    "intensidad_gestion",
    "friccion_contacto",
)
_RATE_COLUMNS = (
    "tasa_cumplimiento",
    "tasa_contacto_cliente",
    "tasa_cumpl_promesas",
    "ratio_promesas_rotas",
)
_COUNT_COLUMNS = (
    "num_facturas_prev",
    "moras_consecutivas",
    "num_gestiones_factura",
    "num_no_contesta_cons",
    "num_promesas_rotas",
    "promesas_total",
)
_FLAG_COLUMNS = (
    "tiene_disputa_activa",
    "tiene_promesa_activa",
    "sin_gestion_previa",
    "esta_vencida_al_corte",
    "cliente_nuevo",
)
_AGG_EXPRS = {
    f"{column}_{agg_function}": f"double({agg_function}({column}))"
    for columns, agg_functions in (
        (_NUMERIC_COLUMNS, ("mean", "max")),
        (_RATE_COLUMNS, ("mean",)),
        (_COUNT_COLUMNS, ("sum", "mean")),
        (_FLAG_COLUMNS, ("mean",)),
    )
    for column in columns
    for agg_function in agg_functions
}
CLIENT_FEATURES = (*_AGG_EXPRS, "n_facturas_total", "n_cortes_total")
NO_SINGLE_SECTOR = "sin_sector_unico"


def client_features(snapshots: DataFrame) -> DataFrame:
    """Aggregate prepared snapshots into 49 features and the most frequent sector per client. The label is not used.

    If a client has no values for a feature, it is imputed with the median of the other clients.
    """
    decoded_snapshots = with_sql(
        snapshots, sector=f"coalesce({decode_sector_sql()}, '{NO_SINGLE_SECTOR}')"
    )
    sector_counts_sql = ", ".join(
        f"struct(-count_if(sector = '{name}'), '{name}')"
        for name in (*SECTORS, NO_SINGLE_SECTOR)
    )
    client_aggregates = summarise(
        decoded_snapshots,
        "cliente_id",
        **_AGG_EXPRS,
        n_cortes_total="count(*)",
        sector_dominante_modal=f"least({sector_counts_sql}).col2",
    )
    # Run the distinct count separately so the wide aggregates are shuffled once per client, not once per invoice.
    invoice_counts = summarise(
        snapshots, "cliente_id", n_facturas_total="count(DISTINCT factura_id)"
    )
    clients = client_aggregates.join(invoice_counts, "cliente_id")
    return _fill_nulls_with_median(
        pin(
            clients.selectExpr("cliente_id", *CLIENT_FEATURES, "sector_dominante_modal")
        )
    )


def _fill_nulls_with_median(clients: DataFrame) -> DataFrame:
    has_nulls = clients.selectExpr(
        *(f"bool_or({name} IS NULL) AS {name}" for name in _AGG_EXPRS)
    ).first()
    columns_with_nulls = [name for name in _AGG_EXPRS if has_nulls[name]]
    if not columns_with_nulls:
        return clients
    medians = dict(
        exact_quantiles(
            value_counts(clients, columns_with_nulls), {"median": 50}
        ).collect()
    )
    return clients.fillna(medians) if medians else clients
