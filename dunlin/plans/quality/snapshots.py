"""Data quality checks that run before modelling."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.catalogs import CLASSES, CREDIT_TERMS, SECTOR_FLAGS
from dunlin.errors import DataQualityError
from dunlin.features.predictors import NULL_BEFORE_CONTACT, RATE_COLUMNS
from dunlin.functions.common import to_sql_list
from dunlin.operators.frames import summarise
from dunlin.operators.profiling import (
    checklist,
    duplicate_rows,
    offenders,
    surplus_rows,
)
from dunlin.operators.splits import find_split_violations
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table, read_tables


def feature_table_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check the feature table for duplicates, invalid labels and ranges, unexpected nulls and inconsistent columns.

    Publishes the check results and the table's counts and date range. With ``strict``, then raises
    ``DataQualityError`` listing any failed checks.
    """
    return validate_snapshots(
        read_table(spark, data_dir, "features_ml"), Store(spark, output_dir), strict
    )


def validate_snapshots(snapshots: DataFrame, store: Store, strict: bool) -> DataFrame:
    """Publish and return a feature table's validation results. They are published even if ``strict`` mode raises."""
    label_consistency = summarise(
        snapshots,
        "factura_id",
        differ="min(target_mora) != max(target_mora) OR count(target_mora) NOT IN (0, count(*))",
    )
    checks = checklist(
        duplicate_rows(snapshots, "duplicados_exactos"),
        surplus_rows(
            snapshots, ["factura_id", "num_corte"], "duplicados_factura_corte"
        ),
        offenders(label_consistency, target_inconsistente="differ"),
        offenders(
            snapshots,
            fechas_nulas="fecha_corte IS NULL",
            monto_no_positivo="monto <= 0",
            antiguedad_no_positiva="antiguedad_meses <= 0",
            condicion_invalida=f"(condicion_dias IN {to_sql_list(CREDIT_TERMS)}) IS NOT TRUE",
            target_nulos="target_mora IS NULL",
            target_invalido=f"target_mora NOT IN {to_sql_list(CLASSES)}",
            sector_invalido=f"{' + '.join(SECTOR_FLAGS)} != 1",
            **{rate: f"{rate} NOT BETWEEN 0 AND 1" for rate in RATE_COLUMNS},
            nulos_estructurales=" OR ".join(
                f"({name} IS NULL) != (num_corte = 0)" for name in NULL_BEFORE_CONTACT
            ),
            num_corte_distinto="num_corte != num_gestiones_factura",
            dias_distintos="dias_hasta_vence != condicion_dias - dias_desde_emision",
        ),
    )
    table_stats = summarise(
        snapshots,
        filas="count(*)",
        facturas="count(DISTINCT factura_id)",
        clientes="count(DISTINCT cliente_id)",
        fecha_min="min(fecha_corte)",
        fecha_max="max(fecha_corte)",
    )
    results = store.publish(validation_checklist=checks, table_extent=table_stats).read(
        "validation_checklist"
    )
    if strict and (
        failed_checks := sorted(
            row.validacion for row in results.filter("evidencia > 0").collect()
        )
    ):
        raise DataQualityError(
            f"The feature table needs review: {', '.join(failed_checks)}"
        )
    return results


def split_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices in the stored train/test split that are in both sets, duplicated, unknown or missing."""
    return find_split_violations(
        *read_tables(spark, data_dir, "features_ml", "division_facturas")
    )
