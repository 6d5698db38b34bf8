SELECT CASE WHEN f.fecha_pago_real <= DATE '2023-01-30' THEN 'paid'
            WHEN fecha_vencimiento < DATE '2023-01-30' THEN 'overdue' ELSE 'preventive' END AS estado_corte,
    row_number() OVER (PARTITION BY estado_corte ORDER BY coalesce(score, 0) DESC, factura_id)::INT AS posicion,
    factura_id, cliente_id, nombre, sector, monto, fecha_vencimiento,
    if(estado_corte = 'paid', f.fecha_pago_real, NULL) AS fecha_pago_real,
    greatest(least(f.fecha_pago_real, DATE '2023-01-30') - fecha_vencimiento, 0)::INT AS dias_mora_observable,
    predicted_class, any_late_probability, high_risk_probability, score AS priority_score_0_100, rating_estrellas
FROM facturas f JOIN clientes USING (cliente_id)
LEFT JOIN ${scores_at_cut} USING (factura_id) LEFT JOIN segmentos_cliente USING (cliente_id)
WHERE fecha_emision <= DATE '2023-01-30' AND estado_factura NOT IN ('anulada', 'castigada')
QUALIFY posicion <= 200
