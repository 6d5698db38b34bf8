WITH invoices AS (
    SELECT factura_id, json_object(
        'monto', monto, 'estado_factura', estado_factura, 'sector', sector, 'tiene_garantia', tiene_garantia::INT,
        'dias_hasta_vence', fecha_vencimiento - DATE '2023-01-30',
        'dias_mora_observable', greatest(DATE '2023-01-30' - fecha_vencimiento, 0),
        'rating_estrellas', coalesce(rating_estrellas, 3),
        'any_late_probability', any_late_probability, 'high_risk_probability', high_risk_probability) AS fields
    FROM ${active_invoices} LEFT JOIN clientes USING (cliente_id) LEFT JOIN segmentos_cliente USING (cliente_id)
    LEFT JOIN ${scores_at_cut} USING (factura_id)
), tests AS (
    SELECT factura_id, regla_id, regexp_extract(name, '_(gte|lte)$', 1) AS test,
        json_extract(fields, regexp_replace(name, '_(gte|lte)$', '')) AS held,
        json_extract(condiciones_json, name) AS wanted,
        CASE WHEN json_type(held) = 'VARCHAR' AND json_type(wanted) = 'VARCHAR'
                 THEN ((held ->> '$') > (wanted ->> '$'))::INT - ((held ->> '$') < (wanted ->> '$'))::INT
             WHEN json_type(held) != 'VARCHAR' AND json_type(wanted) != 'VARCHAR'
                 THEN sign(try_cast(held AS DOUBLE) - try_cast(wanted AS DOUBLE)) END AS excess
    FROM invoices, (SELECT *, unnest(json_keys(condiciones_json)) AS name FROM reglas_accion_sugerida)
), failures AS (
    FROM tests WHERE NOT coalesce(excess = 0 OR (test = 'gte' AND excess > 0) OR (test = 'lte' AND excess < 0), false)
), matches AS (
    FROM (FROM invoices, reglas_accion_sugerida WHERE activa) ANTI JOIN failures USING (factura_id, regla_id)
)
SELECT factura_id, regla_id, nombre_regla, accion_codigo,
    count(regla_id) OVER (PARTITION BY factura_id)::INT AS n_coincidencias
FROM invoices LEFT JOIN matches USING (factura_id)
QUALIFY row_number() OVER (PARTITION BY factura_id ORDER BY prioridad_regla DESC, regla_id) = 1
