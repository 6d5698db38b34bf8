SELECT prediccion_id, h.factura_id,
    row_number() OVER (PARTITION BY h.factura_id ORDER BY orden DESC)::INT AS antiguedad, h.fecha_corte,
    CASE predicted_class WHEN '+30' THEN 'Atraso leve probable' WHEN '+60' THEN 'Atraso alto probable'
        WHEN '+90' THEN 'Atraso critico probable' ELSE 'Pago esperado dentro del plazo' END AS etiqueta,
    round(100 * COLUMNS('^prob_(.*)'))::INT AS "pct_\1",
    resultado_real, nullif(resultado_real, 'pendiente') = predicted_class AS acierto
FROM ${prediction_history} h JOIN predicciones_factura USING (prediccion_id)
QUALIFY antiguedad <= 8
