SELECT prediccion_id, p.factura_id,
    row_number() OVER (PARTITION BY p.factura_id ORDER BY fecha_corte, created_at, prediccion_id)::INT AS orden,
    fecha_corte, predicted_class, any_late_probability, high_risk_probability, score AS priority_score_0_100, nivel,
    fecha_pago_real, dias_mora_real,
    coalesce(target_mora, CASE WHEN dias_mora_real <= 0 THEN 'on_time' WHEN dias_mora_real <= 30 THEN '+30'
        WHEN dias_mora_real <= 60 THEN '+60' WHEN dias_mora_real > 60 THEN '+90' ELSE 'pendiente' END) AS resultado_real
FROM ${scored_predictions} p
LEFT JOIN facturas paid ON paid.factura_id = p.factura_id AND fecha_pago_real <= DATE '2023-01-30'
WHERE fecha_corte <= DATE '2023-01-30' AND p.factura_id IN (SELECT factura_id FROM facturas)
