"""Predictors for what-if forms, where a user enters invoice details manually and any field may be blank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.catalogs import SECTORS
from dunlin.features.predictors import (
    NUMERIC_PREDICTORS,
    RATE_COLUMNS,
    SECTOR_ONE_HOT_EXPRS,
    with_derived_predictors,
)
from dunlin.functions.common import first_match
from dunlin.operators.frames import with_sql
from dunlin.sources.schemas import SCHEMAS

# Default values for blank fields, as SQL literals.
FORM_DEFAULTS = {
    **{name: "0" for name in NUMERIC_PREDICTORS if name in SCHEMAS["formularios"]},
    **dict.fromkeys(RATE_COLUMNS, "0.5D"),
    "sector": "'servicios'",
    "ultimo_resultado_enc": "'cod_nan'",
}
DUE_DATE_EXPR = (
    "coalesce(fecha_vencimiento, date_add(fecha_emision, coalesce(condicion_dias, 0)))"
)


def validate_form() -> Column:
    """Return a column containing ``ok`` or the reason the form cannot be scored."""
    has_missing_field = F.expr(
        "fecha_emision IS NULL OR fecha_corte IS NULL OR monto IS NULL"
    )
    return first_match(
        [
            (has_missing_field, "missing_field"),
            (~F.col("sector").isin(*SECTORS), "bad_sector"),
        ],
        "ok",
    )


def with_form_predictors(forms: DataFrame) -> DataFrame:
    """Add ``outcome`` and all predictors. The predictors are valid only where the outcome is ``ok``."""
    imputed_forms = with_sql(
        forms.withColumn("outcome", validate_form()),
        fecha_vencimiento=DUE_DATE_EXPR,
        **{name: f"coalesce({name}, {value})" for name, value in FORM_DEFAULTS.items()},
    )
    avg_amount_sql = "if(monto_promedio_hist > 0, monto_promedio_hist, monto)"
    days_since_contact_sql = "greatest(datediff(fecha_corte, fecha_ultima_gestion), 0)"
    base_predictors = with_sql(
        imputed_forms,
        condicion_dias="if(condicion_dias = 0, datediff(fecha_vencimiento, fecha_emision), condicion_dias)",
        monto_promedio_hist=avg_amount_sql,
        ratio_monto=f"coalesce(try_divide(monto, {avg_amount_sql}), 1)",
        dias_hasta_vence="datediff(fecha_vencimiento, fecha_corte)",
        dias_transcurridos_corte="greatest(datediff(fecha_corte, fecha_emision), 0)",
        dias_desde_ultima_gestion=f"if(fecha_ultima_gestion IS NULL, -1, {days_since_contact_sql})",
        sin_gestion_previa="int(fecha_ultima_gestion IS NULL)",
        **{rate: f"least(greatest({rate}, 0), 1)" for rate in RATE_COLUMNS},
        **SECTOR_ONE_HOT_EXPRS,
    )
    return with_derived_predictors(base_predictors)
