-- Every stored prediction with its class and scores; it stands if it is the last one for its invoice and day.
SELECT *,
    greatest(prob_pago_plazo, prob_atraso_leve, prob_atraso_alto, prob_atraso_critico) AS confidence,
    CASE confidence WHEN prob_atraso_leve THEN '+30' WHEN prob_atraso_alto THEN '+60'
                    WHEN prob_atraso_critico THEN '+90' ELSE 'on_time' END AS predicted_class,
    prob_atraso_leve + prob_atraso_alto + prob_atraso_critico AS any_late_probability,
    prob_atraso_alto + prob_atraso_critico AS high_risk_probability,
    round(100 * (0.4 * prob_atraso_leve + 0.7 * prob_atraso_alto + prob_atraso_critico), 2) AS score,
    CASE WHEN score >= 80 THEN 'Critica' WHEN score >= 60 THEN 'Alta' WHEN score >= 40 THEN 'Media'
         ELSE 'Baja' END AS nivel,
    prediccion_id = max(prediccion_id) OVER (PARTITION BY factura_id, fecha_corte) AS stands
FROM predicciones_factura
