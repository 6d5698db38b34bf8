WITH factors AS (
    SELECT prediccion_id,
        CASE WHEN fecha_corte > fecha_vencimiento OR bool_or(resultado = 'disputa_monto') THEN 1
             WHEN arg_max(resultado, (fecha_gestion, gestion_id)) = 'confirma_pago' THEN 0.75
             WHEN arg_max(resultado, (fecha_gestion, gestion_id)) = 'promesa_de_pago' THEN 0.85
             ELSE 1 END::DOUBLE AS factor
    FROM predicciones_factura p JOIN facturas USING (factura_id)
    LEFT JOIN gestiones g ON g.factura_id = p.factura_id AND fecha_gestion <= fecha_corte
    GROUP BY prediccion_id, fecha_corte, fecha_vencimiento
), adjusted AS (
    SELECT prediccion_id, factor,
        prob_pago_plazo + (1 - factor) * (prob_atraso_leve + prob_atraso_alto + prob_atraso_critico) AS prob_pago_plazo,
        factor * COLUMNS('^prob_atraso.*') AS "\0"
    FROM predicciones_factura JOIN factors USING (prediccion_id)
)
SELECT *,
    CASE greatest(prob_pago_plazo, prob_atraso_leve, prob_atraso_alto, prob_atraso_critico)
        WHEN prob_atraso_leve THEN '+30' WHEN prob_atraso_alto THEN '+60' WHEN prob_atraso_critico THEN '+90'
        ELSE 'on_time' END AS predicted_class,
    round(100 * (0.4 * prob_atraso_leve + 0.7 * prob_atraso_alto + prob_atraso_critico), 2) AS priority_score_0_100
FROM adjusted
