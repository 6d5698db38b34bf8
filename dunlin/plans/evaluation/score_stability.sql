SELECT factura_id, count(*) AS n_cortes, avg(change) AS cambio_medio, max(change) AS cambio_max,
    max(score) - min(score) AS rango, count(*) FILTER (switched) AS cambios_clase
FROM (SELECT *, abs(score - lag(score) OVER dates) AS change,
          predicted_class != lag(predicted_class) OVER dates AS switched
      FROM ${scored_predictions} WHERE stands WINDOW dates AS (PARTITION BY factura_id ORDER BY fecha_corte))
GROUP BY factura_id HAVING n_cortes >= 2
