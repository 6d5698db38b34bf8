-- The standing prediction of each invoice for exactly the default cut.
SELECT factura_id, predicted_class, any_late_probability, high_risk_probability, score, nivel
FROM ${scored_predictions}
WHERE stands AND fecha_corte = DATE '2023-01-30'
