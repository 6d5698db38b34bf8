"""Data dictionary of the predictors, for consumers of the scores."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.catalogs import SECTOR_FLAGS, SECTORS
from dunlin.operators.frames import create_small_table

PREDICTOR_DESCRIPTIONS = {
    "invoice": {
        "monto": "Amount invoiced",
        "ratio_monto": "Amount over the client's usual amount",
        "condicion_dias": "Credit term in days",
        "dias_transcurridos_corte": "Days from issue to the cut",
        "dias_hasta_vence": "Days from the cut to the due date, negative once overdue",
        "dias_hasta_vence_pos": "Days left to pay, 0 once overdue",
        "dias_mora_observable": "Days overdue at the cut",
        "esta_vencida_al_corte": "1 if overdue at the cut",
    },
    "client": {
        "antiguedad_meses": "Months as a client",
        "tiene_garantia": "1 if a guarantee backs the client",
        **{
            name: f"1 if the client's sector is {sector}"
            for name, sector in zip(SECTOR_FLAGS, SECTORS)
        },
    },
    "history": {
        "num_facturas_prev": "Earlier invoices of the client",
        "cliente_nuevo": "1 if there is no earlier invoice",
        "monto_promedio_hist": "Mean amount of the earlier invoices",
        "mora_promedio_hist": "Mean days late of the settled invoices",
        "mora_ultimo_tramo": "Days late of the most recently issued settled invoices",
        "tasa_cumplimiento": "Share of the settled invoices paid on time",
        "moras_consecutivas": "Latest invoices paid late in a row",
    },
    "contact": {
        "num_gestiones_factura": "Contacts about this invoice so far",
        "sin_gestion_previa": "1 before the first contact",
        "dias_desde_ultima_gestion": "Days since the contact before, -1 without one",
        "ultimo_resultado_enc": "Code of the last contact's result",
        "num_no_contesta_cons": "Latest contacts in a row that reached nobody",
        "tasa_contacto_cliente": "Share of the client's contacts that reached someone",
        "intensidad_gestion": "Contacts per day since issue",
        "friccion_contacto": "Unanswered run as a share of the invoice's contacts",
        "tiene_disputa_activa": "1 if the amount is disputed",
    },
    "promise": {
        "tiene_promesa_activa": "1 while a promise to pay is running",
        "promesas_total": "Promises that the client has made",
        "num_promesas_rotas": "Promises that the client has broken",
        "tasa_cumpl_promesas": "Share of the resolved promises that were kept",
        "ratio_promesas_rotas": "Broken promises as a share of all",
    },
}


def build_predictor_dictionary(spark: SparkSession) -> DataFrame:
    """Return one row per predictor with its group and description."""
    rows = (
        (name, group, description)
        for group, predictors in PREDICTOR_DESCRIPTIONS.items()
        for name, description in predictors.items()
    )
    return create_small_table(
        spark, rows, "variable string, grupo string, significado string"
    )
