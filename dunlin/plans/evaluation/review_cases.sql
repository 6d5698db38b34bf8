WITH latest AS (
    SELECT factura_id, fecha_corte, actual_class, predicted_class, confidence, abs(confidence - 0.25) AS margen
    FROM ${judged_predictions} QUALIFY fecha_corte = max(fecha_corte) OVER (PARTITION BY factura_id)
)
FROM (SELECT 'error_confiado' AS lista, row_number() OVER (ORDER BY confidence DESC, factura_id)::INT AS posicion, *
      FROM latest WHERE actual_class != predicted_class
      UNION ALL SELECT 'frontera', row_number() OVER (ORDER BY confidence, factura_id)::INT, * FROM latest)
WHERE posicion <= 10
