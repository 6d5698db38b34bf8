-- The feature table with all predictors.
SELECT * REPLACE (coalesce(s.dias_desde_ultima_gestion, -1) AS dias_desde_ultima_gestion,
                  'cod_' || coalesce(s.ultimo_resultado_enc::VARCHAR, 'nan') AS ultimo_resultado_enc),
    (s.dias_desde_ultima_gestion IS NULL AND s.ultimo_resultado_enc IS NULL)::INT AS sin_gestion_previa,
    condicion_dias - dias_hasta_vence AS dias_transcurridos_corte,
    if(dias_hasta_vence < 0, 1, 0) AS esta_vencida_al_corte,
    if(dias_hasta_vence IS NULL, NULL, greatest(0, -dias_hasta_vence)) AS dias_mora_observable,
    if(dias_hasta_vence IS NULL, NULL, greatest(0, dias_hasta_vence)) AS dias_hasta_vence_pos,
    if(num_facturas_prev = 0, 1, 0) AS cliente_nuevo,
    if(dias_transcurridos_corte IS NULL, NULL,
       num_gestiones_factura / greatest(dias_transcurridos_corte + 1, 1)) AS intensidad_gestion,
    num_no_contesta_cons / greatest(num_gestiones_factura, 1) AS friccion_contacto,
    num_promesas_rotas / greatest(promesas_total, 1) AS ratio_promesas_rotas
FROM features_ml s
