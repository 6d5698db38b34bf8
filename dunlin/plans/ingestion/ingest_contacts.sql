WITH sent AS (
    SELECT solicitud_id, bien_formada, body ->> 'factura_id' AS factura_id,
        (body ->> 'fecha_gestion')::DATE AS fecha_gestion, body ->> 'canal' AS canal,
        (body ->> 'contacto_exitoso')::BOOLEAN AS reached, body ->> 'resultado' AS resultado,
        body ->> 'motivo_no_pago' AS reason
    FROM ${checked_requests} WHERE tipo = 'crear_gestion'
), judged AS (
    SELECT *,
        CASE WHEN NOT bien_formada THEN 'malformed'
             WHEN fecha_emision IS NULL THEN 'unknown_invoice'
             WHEN canal NOT IN ('whatsapp', 'email', 'llamada', 'visita', 'carta_notarial') THEN 'bad_channel'
             WHEN NOT list_contains(if(reached,
                 ['pagado', 'confirma_pago', 'promesa_de_pago', 'en_proceso_interno', 'disputa_monto', 'rechazo_pago'],
                 ['cliente_ausente', 'no_contesta', 'numero_invalido']), resultado) THEN 'bad_result'
             WHEN fecha_gestion < fecha_emision THEN 'before_issue'
             WHEN fecha_gestion > fecha_pago_real THEN 'after_payment'
             WHEN reason NOT IN ('flujo_caja', 'disputa_monto', 'problema_facturacion', 'proceso_interno',
                 'en_proceso_interno', 'no_recibio_factura', 'sin_respuesta', 'otro') THEN 'bad_reason'
             WHEN reason IS NOT NULL AND (NOT reached OR fecha_gestion <= fecha_vencimiento OR resultado = 'pagado')
                 THEN 'reason_not_allowed'
             ELSE 'accepted' END AS outcome
    FROM sent LEFT JOIN facturas USING (factura_id)
), added AS (
    SELECT solicitud_id,
        printf('GESAPP%06d', (SELECT count(*) FROM gestiones) + row_number() OVER (ORDER BY solicitud_id))
            AS gestion_id,
        factura_id, cliente_id, fecha_gestion,
        greatest(fecha_gestion - fecha_vencimiento, 0)::INT AS dias_mora_en_gestion,
        resultado = 'disputa_monto' AND estado_factura != 'pagada' AS abre_disputa
    FROM judged WHERE outcome = 'accepted'
)
SELECT solicitud_id, outcome, added.* EXCLUDE (solicitud_id) FROM judged LEFT JOIN added USING (solicitud_id)
