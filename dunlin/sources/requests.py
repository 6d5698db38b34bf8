"""Strict parsing of change request JSON bodies against the schema of each request type."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.frames import with_sql
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.workspace import pin

ENVELOPE_COLUMNS = tuple(SCHEMAS["solicitudes"])

FIELD_TYPES = {
    "factura_id": "string",
    "cliente_id": "string",
    "fecha_emision": "date",
    "fecha_vencimiento": "date",
    "fecha_pago_real": "date",
    "condicion_dias": "int",
    "monto": "double",
    "saldo_pendiente": "double",
    "estado_factura": "string",
    "fecha_gestion": "date",
    "canal": "string",
    "contacto_exitoso": "boolean",
    "resultado": "string",
    "motivo_no_pago": "string",
    "observacion": "string",
    "gestion_id": "string",
    "fecha_compromiso": "date",
    "estado_promesa": "string",
    "se_cumplio": "boolean",
    "fecha_pago": "date",
    "fecha_corte": "date",
    "recalculate": "boolean",
    "use_prepared_snapshot": "boolean",
}

EDITABLE_FIELDS = (
    "cliente_id",
    "fecha_emision",
    "fecha_vencimiento",
    "fecha_pago_real",
    "condicion_dias",
    "monto",
    "saldo_pendiente",
    "estado_factura",
)


class BodySchema(NamedTuple):
    """Required and optional body fields for a request type. Any other field is ignored."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()


BODY_SCHEMAS = {
    "crear_factura": BodySchema(
        ("cliente_id", "fecha_emision", "fecha_vencimiento", "monto"),
        (
            "factura_id",
            "fecha_pago_real",
            "condicion_dias",
            "saldo_pendiente",
            "estado_factura",
        ),
    ),
    "editar_factura": BodySchema((), EDITABLE_FIELDS),
    "crear_gestion": BodySchema(
        ("factura_id", "fecha_gestion", "canal", "contacto_exitoso", "resultado"),
        ("motivo_no_pago", "observacion", "recalculate"),
    ),
    "crear_promesa": BodySchema(("gestion_id", "fecha_compromiso"), ("recalculate",)),
    "editar_promesa": BodySchema(("estado_promesa",), ("se_cumplio",)),
    "registrar_pago": BodySchema(("factura_id", "fecha_pago")),
    "puntuar_factura": BodySchema(
        ("factura_id",), ("fecha_corte", "use_prepared_snapshot")
    ),
}

DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"

# SQL predicates that check whether the JSON variant in ``{0}`` is valid for each type, without type coercion.
_TYPE_CHECKS = {
    "string": "schema_of_variant({0}) = 'STRING'",
    "boolean": "schema_of_variant({0}) = 'BOOLEAN'",
    "int": "schema_of_variant({0}) = 'BIGINT'",
    "double": "schema_of_variant({0}) NOT IN ('STRING', 'BOOLEAN') AND abs(try_cast({0} AS double)) < double('inf')",
    "date": "try_cast({0} AS string) RLIKE r'{date}'",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON parser ignores trailing content after the first value. To detect it, wrap the body in a two-element array
# ending in a sentinel: the body is exactly one object only if the sentinel is parsed next. The sentinel is a hash of
# the body, so the body cannot spoof it.
_BODY_WITH_SENTINEL = (
    """'[' || cuerpo || ', {"end_mark": ' || xxhash64(cuerpo) || '}]'"""
)
_SENTINEL_CHECK = (
    "size(pair) = 2 AND try_cast(pair[1].end_mark AS bigint) = xxhash64(cuerpo)"
)


def deduplicate_requests(requests: DataFrame, *request_types: str) -> DataFrame:
    """Deduplicate requests by ``solicitud_id``, keeping only ``request_types`` if any are given."""
    return (
        requests.filter(F.col("tipo").isin(*request_types))
        if request_types
        else requests
    ).dropDuplicates(["solicitud_id"])


def parse_requests(requests: DataFrame, *request_types: str) -> DataFrame:
    """Parse the bodies of the given request types (default: all) and checkpoint so the JSON is parsed only once.

    Adds the validity flag ``bien_formada``, the struct ``body`` with the typed fields, and ``nulled`` with the names of
    fields explicitly set to null. A request is malformed, and its ``body`` null, if its type is unknown, its text is
    not exactly one JSON object, a required field is missing or null, or a field has the wrong type.
    """
    body_schemas = {
        request_type: BODY_SCHEMAS[request_type]
        for request_type in request_types or BODY_SCHEMAS
    }
    fields = [
        name
        for name in FIELD_TYPES
        if any(
            name in schema.required + schema.optional
            for schema in body_schemas.values()
        )
    ]
    json_schema = f"array<struct<{', '.join(f'{name} variant' for name in [*fields, 'end_mark'])}>>"
    wrapped_df = requests.select(
        *ENVELOPE_COLUMNS,
        F.from_json(
            F.expr(_BODY_WITH_SENTINEL), json_schema, _STRICT_JSON_OPTIONS
        ).alias("pair"),
    )
    parsed_df = wrapped_df.selectExpr(
        *ENVELOPE_COLUMNS, f"if({_SENTINEL_CHECK}, pair[0], NULL) AS sent"
    )

    typed_fields_sql = ", ".join(
        f"{_typed_field_sql(name, body_schemas)} AS {name}" for name in fields
    )
    null_fields_sql = ", ".join(
        f"if(is_variant_null(sent.{name}), '{name}', NULL)" for name in fields
    )
    typed_df = with_sql(
        parsed_df,
        body=f"struct({typed_fields_sql})",
        nulled=f"array_compact(array({null_fields_sql}))",
    )

    when_clauses = " ".join(
        f"WHEN '{request_type}' THEN {_completeness_check_sql(schema)}"
        for request_type, schema in body_schemas.items()
    )
    validated_df = with_sql(
        typed_df,
        bien_formada=f"(sent IS NOT NULL AND CASE tipo {when_clauses} END) IS TRUE",
    )
    return pin(with_sql(validated_df, body="if(bien_formada, body, NULL)").drop("sent"))


def _typed_field_sql(name: str, body_schemas: dict[str, BodySchema]) -> str:
    request_types_sql = ", ".join(
        f"'{request_type}'"
        for request_type, schema in body_schemas.items()
        if name in schema.required + schema.optional
    )
    type_check = _TYPE_CHECKS[FIELD_TYPES[name]].format(
        f"sent.{name}", date=DATE_PATTERN
    )
    return f"if(tipo IN ({request_types_sql}) AND {type_check}, try_cast(sent.{name} AS {FIELD_TYPES[name]}), NULL)"


def _completeness_check_sql(schema: BodySchema) -> str:
    required_checks = [f"body.{name} IS NOT NULL" for name in schema.required]
    optional_checks = [
        f"(body.{name} IS NOT NULL OR sent.{name} IS NULL OR is_variant_null(sent.{name}))"
        for name in schema.optional
    ]
    return " AND ".join(required_checks + optional_checks)
