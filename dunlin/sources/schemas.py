"""Schemas of the input tables."""

from collections.abc import Mapping

from dunlin.catalogs import SECTOR_FLAGS

SCHEMAS: dict[str, dict[str, str]] = {
    "clientes": {
        "cliente_id": "string",
        "nombre": "string",
        "sector": "string",
        "antiguedad_meses": "int",
        "tiene_garantia": "boolean",
    },
    "facturas": {
        "factura_id": "string",
        "cliente_id": "string",
        "fecha_emision": "date",
        "fecha_vencimiento": "date",
        "fecha_pago_real": "date",
        "condicion_dias": "int",
        "monto": "double",
        "target_mora": "string",
        "dias_mora_real": "int",
        "saldo_pendiente": "double",
        "estado_factura": "string",
        "updated_at": "timestamp",
    },
    "gestiones": {
        "gestion_id": "string",
        "factura_id": "string",
        "cliente_id": "string",
        "fecha_gestion": "date",
        "canal": "string",
        "contacto_exitoso": "boolean",
        "resultado": "string",
        "motivo_no_pago": "string",
        "dias_mora_en_gestion": "int",
        "observacion": "string",
        "created_at": "timestamp",
    },
    "promesas_pago": {
        "promesa_id": "string",
        "gestion_id": "string",
        "factura_id": "string",
        "cliente_id": "string",
        "fecha_promesa": "date",
        "fecha_compromiso": "date",
        "se_cumplio": "boolean",
        "estado_promesa": "string",
        "updated_at": "timestamp",
    },
    "predicciones_factura": {
        "prediccion_id": "bigint",
        "factura_id": "string",
        "cliente_id": "string",
        "fecha_corte": "date",
        "modelo_version": "string",
        "prob_pago_plazo": "double",
        "prob_atraso_leve": "double",
        "prob_atraso_alto": "double",
        "prob_atraso_critico": "double",
        "created_at": "timestamp",
    },
    "segmentos_cliente": {
        "cliente_id": "string",
        "cluster": "int",
        "rating_estrellas": "int",
    },
    "reglas_accion_sugerida": {
        "regla_id": "bigint",
        "accion_codigo": "string",
        "nombre_regla": "string",
        "prioridad_regla": "int",
        "condiciones_json": "string",
        "activa": "boolean",
    },
    "solicitudes": {
        "solicitud_id": "bigint",
        "enviada_at": "timestamp",
        "tipo": "string",
        "recurso_id": "string",
        "cuerpo": "string",
    },
    "formularios": {
        "formulario_id": "bigint",
        "fecha_emision": "date",
        "fecha_vencimiento": "date",
        "fecha_corte": "date",
        "fecha_ultima_gestion": "date",
        "estado_factura": "string",
        "sector": "string",
        "ultimo_resultado_enc": "string",
        "monto": "double",
        "saldo_pendiente": "double",
        "monto_promedio_hist": "double",
        "mora_promedio_hist": "double",
        "mora_ultimo_tramo": "double",
        "tasa_cumplimiento": "double",
        "tasa_contacto_cliente": "double",
        "tasa_cumpl_promesas": "double",
        "condicion_dias": "int",
        "antiguedad_meses": "int",
        "tiene_garantia": "int",
        "tiene_disputa_activa": "int",
        "tiene_promesa_activa": "int",
        "num_facturas_prev": "int",
        "moras_consecutivas": "int",
        "num_gestiones_factura": "int",
        "num_no_contesta_cons": "int",
        "num_promesas_rotas": "int",
        "promesas_total": "int",
    },
    "features_ml": {
        "factura_id": "string",
        "cliente_id": "string",
        "num_corte": "int",
        "fecha_corte": "date",
        "monto": "double",
        "condicion_dias": "int",
        "antiguedad_meses": "int",
        "tiene_garantia": "int",
        **dict.fromkeys(SECTOR_FLAGS, "int"),
        "num_facturas_prev": "int",
        "mora_promedio_hist": "double",
        "mora_ultimo_tramo": "double",
        "tasa_cumplimiento": "double",
        "monto_promedio_hist": "double",
        "ratio_monto": "double",
        "moras_consecutivas": "int",
        "num_gestiones_factura": "int",
        "dias_desde_ultima_gestion": "int",
        "dias_desde_emision": "int",
        "dias_hasta_vence": "int",
        "tasa_contacto_cliente": "double",
        "ultimo_resultado_enc": "int",
        "num_no_contesta_cons": "int",
        "tiene_disputa_activa": "int",
        "tiene_promesa_activa": "int",
        "num_promesas_rotas": "int",
        "tasa_cumpl_promesas": "double",
        "promesas_total": "int",
        "target_mora": "string",
    },
    "division_facturas": {"factura_id": "string", "conjunto": "string"},
    "lineas_csv": {"linea_id": "bigint", "archivo": "string", "linea": "string"},
}

# Primary key of each of the four ledger tables.
LEDGER_IDS = {
    "clientes": "cliente_id",
    "facturas": "factura_id",
    "gestiones": "gestion_id",
    "promesas_pago": "promesa_id",
}

# Maps current column names to the names used in older exports.
LEGACY_COLUMN_NAMES = {"target_mora": "target"}

# Derived columns that jobs partition by when writing these tables.
PARTITION_COLUMNS = {"predicciones_factura": ("mes_corte",)}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
