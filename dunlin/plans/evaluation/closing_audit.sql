SELECT factura_id, fecha_corte, actual_class, predicted_class,
    predicted_class IN ('on_time', '+30') AND actual_class IN ('+60', '+90') AS error_direccion,
    bool_or(fecha_corte < fecha_vencimiento AND predicted_class IN ('+60', '+90')) OVER (PARTITION BY factura_id)
        AND actual_class != 'on_time' AS acierto_preventivo
FROM ${judged_predictions}
QUALIFY fecha_corte = max(fecha_corte) OVER (PARTITION BY factura_id)
