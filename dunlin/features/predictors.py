"""The model's 39 predictor columns and the logic for derived predictors."""

from pyspark.sql import DataFrame

from dunlin.catalogs import SECTOR_FLAGS, SECTORS
from dunlin.operators.frames import with_sql

LAST_RESULT_COLUMN = "ultimo_resultado_enc"
NUMERIC_PREDICTORS = (
    "monto",
    "monto_promedio_hist",
    "ratio_monto",
    "mora_promedio_hist",
    "mora_ultimo_tramo",
    "tasa_cumplimiento",
    "tasa_contacto_cliente",
    "tasa_cumpl_promesas",
    "intensidad_gestion",
    "friccion_contacto",
    "ratio_promesas_rotas",
    "num_gestiones_factura",
    "dias_hasta_vence_pos",
    "dias_mora_observable",
    "num_no_contesta_cons",
    "num_promesas_rotas",
    "promesas_total",
    "dias_transcurridos_corte",
    "condicion_dias",
    "antiguedad_meses",
    "num_facturas_prev",
    "moras_consecutivas",
    "dias_desde_ultima_gestion",
    "dias_hasta_vence",
    "tiene_garantia",
    *SECTOR_FLAGS,
    "tiene_disputa_activa",
    "tiene_promesa_activa",
    "sin_gestion_previa",
    "esta_vencida_al_corte",
    "cliente_nuevo",
)
PREDICTORS = (*NUMERIC_PREDICTORS, LAST_RESULT_COLUMN)
RATE_COLUMNS = ("tasa_cumplimiento", "tasa_contacto_cliente", "tasa_cumpl_promesas")

# Columns that must never be used as predictors.
ID_COLUMNS = ("factura_id", "cliente_id", "fecha_corte")
LABEL_COLUMN = "target_mora"

# Columns that are null by design until an invoice's first contact.
NULL_BEFORE_CONTACT = ("dias_desde_ultima_gestion", LAST_RESULT_COLUMN)

SECTOR_ONE_HOT_EXPRS = {
    name: f"int(sector <=> '{sector}')" for name, sector in zip(SECTOR_FLAGS, SECTORS)
}


def decode_sector_sql() -> str:
    """Return SQL that decodes the one-hot sector flags, yielding null unless exactly one flag is set."""
    flag_count = " + ".join(f"int({name} > 0)" for name in SECTOR_FLAGS)
    when_clauses = " ".join(
        f"WHEN {name} > 0 THEN '{sector}'"
        for name, sector in zip(SECTOR_FLAGS, SECTORS)
    )
    return f"if({flag_count} = 1, CASE {when_clauses} END, NULL)"


def select_client_attributes(clients: DataFrame) -> DataFrame:
    """Prepare the client table for predictors and rules: drop the name and cast the guarantee flag to 0/1."""
    return with_sql(clients.drop("nombre"), tiene_garantia="int(tiene_garantia)")


def with_derived_predictors(df: DataFrame) -> DataFrame:
    """Add the derived predictors shared by training, live scoring and forms.

    Null inputs yield 0 for flags and null for the other predictors.
    """
    return with_sql(
        df,
        esta_vencida_al_corte="if(dias_hasta_vence < 0, 1, 0)",
        dias_mora_observable="if(dias_hasta_vence > 0, 0, -dias_hasta_vence)",
        dias_hasta_vence_pos="if(dias_hasta_vence < 0, 0, dias_hasta_vence)",
        cliente_nuevo="if(num_facturas_prev = 0, 1, 0)",
        intensidad_gestion="num_gestiones_factura / if(dias_transcurridos_corte < 0, 1, dias_transcurridos_corte + 1)",
        friccion_contacto="num_no_contesta_cons / greatest(num_gestiones_factura, 1)",
        ratio_promesas_rotas="num_promesas_rotas / greatest(promesas_total, 1)",
    )


def prepare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Encode the "no contact yet" nulls in feature table rows explicitly and add the derived predictors."""
    encoded = with_sql(
        snapshots,
        sin_gestion_previa="int(dias_desde_ultima_gestion IS NULL AND ultimo_resultado_enc IS NULL)",
        dias_desde_ultima_gestion="coalesce(dias_desde_ultima_gestion, -1)",
        ultimo_resultado_enc="concat('cod_', coalesce(string(ultimo_resultado_enc), 'nan'))",
        dias_transcurridos_corte="condicion_dias - dias_hasta_vence",
    )
    return with_derived_predictors(encoded)
