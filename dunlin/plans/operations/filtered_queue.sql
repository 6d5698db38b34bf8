SELECT factura_id, cliente_id, f.monto, sector, coalesce(rating_estrellas::VARCHAR, 'sin_rating') AS rating,
    if(tiene_promesa_activa = 1, 'si', 'no') AS promesa_activa,
    if(tiene_disputa_activa = 1, 'si', 'no') AS disputa_activa,
    if(f.sin_gestion_previa = 1, 'si', 'no') AS sin_gestion_previa,
    if(factura_id IN (SELECT factura_id FROM ${promises_at_cutoff} p WHERE p.vencida), 'si', 'no') AS promesa_vencida,
    if(estado_corte = 'overdue', 'si', 'no') AS vencida,
    if(dias_hasta_vence BETWEEN 0 AND 7, 'si', 'no') AS vence_en_7,
    if(f.monto >= 20000 OR ratio_monto >= 1.5, 'si', 'no') AS monto_alto,
    estado_factura AS estado, coalesce(nivel, 'sin_score') AS riesgo
FROM ${active_invoices} JOIN ${cutoff_feature_rows} f USING (factura_id)
JOIN clientes USING (cliente_id) LEFT JOIN segmentos_cliente USING (cliente_id)
LEFT JOIN ${scores_at_cut} USING (factura_id)
