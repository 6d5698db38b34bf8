WITH stored AS (
    SELECT * FROM ${feature_table_build}
    QUALIFY num_corte = max(num_corte) OVER (PARTITION BY factura_id, fecha_corte)
), asked AS (
    SELECT solicitud_id, bien_formada, body ->> 'factura_id' AS factura_id,
        if(bien_formada, coalesce((body ->> 'fecha_corte')::DATE, dia), NULL) AS fecha_corte,
        coalesce((body ->> 'use_prepared_snapshot')::BOOLEAN, true) AS may_use_stored
    FROM ${checked_requests} WHERE tipo = 'puntuar_factura'
), routed AS (
    SELECT solicitud_id, factura_id, fecha_corte,
        CASE WHEN NOT bien_formada THEN 'malformed'
             WHEN fecha_emision IS NULL THEN 'unknown_invoice'
             WHEN fecha_corte < fecha_emision THEN 'cut_before_issue'
             WHEN may_use_stored AND num_corte IS NOT NULL THEN 'prepared_features_snapshot'
             WHEN f.cliente_id NOT IN (SELECT cliente_id FROM clientes) THEN 'unknown_client'
             ELSE 'operational_db' END AS feature_source
    FROM asked LEFT JOIN facturas f USING (factura_id) LEFT JOIN stored USING (factura_id, fecha_corte)
), wanted AS (
    SELECT DISTINCT f.*, fecha_corte FROM routed JOIN facturas f USING (factura_id)
), answers AS (
    SELECT 'prepared_features_snapshot' AS feature_source, * EXCLUDE (ultimo_resultado_enc) FROM stored
    UNION ALL BY NAME
    SELECT 'operational_db' AS feature_source, *
    FROM ${live_payment_history} JOIN ${live_collection_history} USING (factura_id, fecha_corte)
)
SELECT routed.*, num_facturas_prev, mora_promedio_hist, tasa_contacto_cliente, num_gestiones_factura,
    if(num_gestiones_factura = 0, -1, dias_desde_ultima_gestion) AS dias_desde_ultima_gestion, tiene_disputa_activa
FROM routed LEFT JOIN answers USING (factura_id, fecha_corte, feature_source)
