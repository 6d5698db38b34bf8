-- Each distinct request with its UTC day, whether it is well formed, and in that case its JSON body.
WITH fields(tipo, required, optional) AS (VALUES
    ('crear_factura', ['cliente_id', 'fecha_emision', 'fecha_vencimiento', 'monto'],
        ['factura_id', 'fecha_pago_real', 'condicion_dias', 'saldo_pendiente', 'estado_factura']),
    ('editar_factura', [], ['cliente_id', 'fecha_emision', 'fecha_vencimiento', 'monto', 'fecha_pago_real',
        'condicion_dias', 'saldo_pendiente', 'estado_factura']),
    ('crear_gestion', ['factura_id', 'fecha_gestion', 'canal', 'contacto_exitoso', 'resultado'],
        ['motivo_no_pago', 'observacion', 'recalculate']),
    ('crear_promesa', ['gestion_id', 'fecha_compromiso'], ['recalculate']),
    ('editar_promesa', ['estado_promesa'], ['se_cumplio']),
    ('registrar_pago', ['factura_id', 'fecha_pago'], []),
    ('puntuar_factura', ['factura_id'], ['fecha_corte', 'use_prepared_snapshot'])
), sent AS MATERIALIZED (
    SELECT DISTINCT solicitud_id, enviada_at, tipo, recurso_id, if(json_valid(cuerpo), cuerpo, 'null') AS text
    FROM solicitudes
), checked AS (
    SELECT solicitud_id, coalesce(json_type(text, '$.' || field), 'NULL') AS kind, text ->> field AS content,
        CASE WHEN kind = 'NULL' THEN NOT list_contains(required, field)
             WHEN field LIKE 'fecha%' THEN
                 regexp_full_match(content, '\d{4}-\d{2}-\d{2}') AND try_cast(content AS DATE) IS NOT NULL
             WHEN field IN ('monto', 'saldo_pendiente') THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             WHEN field = 'condicion_dias' THEN kind IN ('BIGINT', 'UBIGINT')
             WHEN field IN ('contacto_exitoso', 'se_cumplio', 'recalculate', 'use_prepared_snapshot')
                 THEN kind = 'BOOLEAN'
             ELSE kind = 'VARCHAR' END AND json_type(text) = 'OBJECT' AS fits
    FROM (SELECT *, unnest(required || optional) AS field FROM sent JOIN fields USING (tipo))
)
SELECT solicitud_id, enviada_at, tipo, recurso_id, make_timestamp(epoch_us(enviada_at))::DATE AS dia,
    solicitud_id IN (SELECT solicitud_id FROM checked GROUP BY ALL HAVING bool_and(fits)) AS bien_formada,
    if(solicitud_id IN (SELECT solicitud_id FROM checked GROUP BY ALL HAVING bool_and(fits)), text::JSON, NULL) AS body
FROM sent
