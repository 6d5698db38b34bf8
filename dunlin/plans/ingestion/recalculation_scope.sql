WITH events AS (
    SELECT dia, tipo,
        CASE tipo WHEN 'editar_factura' THEN recurso_id
                  WHEN 'crear_promesa' THEN g.factura_id WHEN 'editar_promesa' THEN p.factura_id
                  WHEN 'crear_gestion' THEN body ->> 'factura_id' WHEN 'registrar_pago' THEN body ->> 'factura_id'
        END AS leads_to
    FROM ${checked_requests}
    LEFT JOIN gestiones g ON g.gestion_id = (body ->> 'gestion_id') LEFT JOIN promesas_pago p ON promesa_id = recurso_id
    WHERE bien_formada
)
SELECT dia, affected.factura_id, if(bool_or(affected.factura_id = leads_to), 'factura', 'cliente') AS alcance,
    count(*) AS n_eventos
FROM events JOIN facturas touched ON touched.factura_id = leads_to JOIN facturas affected USING (cliente_id)
WHERE (tipo != 'editar_factura' OR affected.factura_id = leads_to)
  AND affected.fecha_pago_real IS NULL AND affected.estado_factura NOT IN ('anulada', 'castigada')
GROUP BY dia, affected.factura_id
