SELECT p.*, c.* EXCLUDE (factura_id), monto, condicion_dias, antiguedad_meses, tiene_garantia::INT AS tiene_garantia,
    if(sector = 'retail', 1, 0) AS sector_retail, if(sector = 'manufactura', 1, 0) AS sector_manufactura,
    if(sector = 'servicios', 1, 0) AS sector_servicios, if(sector = 'construccion', 1, 0) AS sector_construccion,
    if(sector = 'agro', 1, 0) AS sector_agro, if(sector = 'tecnologia', 1, 0) AS sector_tecnologia,
    if(sector = 'salud', 1, 0) AS sector_salud, if(sector = 'transporte', 1, 0) AS sector_transporte,
    (fecha_corte - fecha_emision)::INT AS dias_transcurridos_corte,
    (fecha_vencimiento - fecha_corte)::INT AS dias_hasta_vence,
    greatest(dias_hasta_vence, 0) AS dias_hasta_vence_pos,
    greatest(-dias_hasta_vence, 0) AS dias_mora_observable,
    (dias_hasta_vence < 0)::INT AS esta_vencida_al_corte,
    (num_gestiones_factura = 0)::INT AS sin_gestion_previa,
    (num_facturas_prev = 0)::INT AS cliente_nuevo,
    num_gestiones_factura / (dias_transcurridos_corte + 1) AS intensidad_gestion,
    num_no_contesta_cons / greatest(num_gestiones_factura, 1) AS friccion_contacto,
    num_promesas_rotas / greatest(promesas_total, 1) AS ratio_promesas_rotas
FROM ${invoices_with_live_features}
JOIN ${cutoff_payment_history} p USING (factura_id)
JOIN ${cutoff_collection_history} c USING (factura_id)
