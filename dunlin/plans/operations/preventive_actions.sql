SELECT factura_id,
    CASE WHEN fecha_pago_real <= DATE '2023-01-30' OR estado_factura IN ('anulada', 'castigada') THEN 1
         WHEN tiene_disputa_activa = 1 THEN 2
         WHEN tiene_promesa_activa = 1 THEN 3
         WHEN dias_hasta_vence <= 3 AND any_late_probability >= 0.6 THEN 4
         WHEN dias_hasta_vence <= 7 AND any_late_probability >= 0.5 AND coalesce(rating_estrellas, 3) <= 3 THEN 5
         WHEN dias_hasta_vence <= 7 AND predicted_class != 'on_time' THEN 6
         WHEN dias_hasta_vence <= 14 AND high_risk_probability >= 0.5 THEN 7
         WHEN cliente_nuevo = 1 AND any_late_probability >= 0.5 THEN 8
         WHEN sin_gestion_previa = 1 AND score >= 60 THEN 9
         WHEN num_no_contesta_cons >= 3 OR (tasa_contacto_cliente < 0.3 AND num_gestiones_factura >= 2) THEN 10
         WHEN num_promesas_rotas >= 2 AND any_late_probability >= 0.5 THEN 11
         WHEN score >= 70 AND (ratio_monto >= 1.5 OR f.monto >= 20000) THEN 12
         WHEN score >= 80 THEN 13
         WHEN score >= 60 THEN 14
         WHEN score >= 40 THEN 15
         ELSE 16 END AS regla,
    ['SIN_ACCION', 'REVISAR_DISPUTA', 'SEGUIMIENTO_PROMESA', 'CONFIRMAR_FECHA_PAGO', 'RECORDATORIO_PREVENTIVO',
     'RECORDATORIO_PREVENTIVO', 'LLAMADA_SEGUIMIENTO', 'CONFIRMAR_FECHA_PAGO', 'RECORDATORIO_PREVENTIVO',
     'REVISAR_DATOS_CONTACTO', 'LLAMADA_URGENTE', 'REVISION_MANUAL_ALTO_MONTO', 'LLAMADA_URGENTE',
     'LLAMADA_SEGUIMIENTO', 'RECORDATORIO_PREVENTIVO', 'SIN_ACCION'][regla] AS accion_codigo
FROM ${cutoff_feature_rows} f JOIN facturas USING (factura_id) JOIN ${scores_at_cut} USING (factura_id)
LEFT JOIN segmentos_cliente USING (cliente_id)
WHERE dias_hasta_vence >= 0
