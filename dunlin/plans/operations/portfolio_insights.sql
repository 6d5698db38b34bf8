SELECT estado_corte, count(*) AS n_facturas, count(score) AS n_puntuadas,
    count(*) FILTER (nivel = 'Critica') AS n_critica, count(*) FILTER (nivel = 'Alta') AS n_alta,
    count(*) FILTER (nivel = 'Media') AS n_media, count(*) FILTER (nivel = 'Baja') AS n_baja,
    avg(any_late_probability) AS any_late_medio, avg(high_risk_probability) AS high_risk_medio,
    count(*) FILTER (predicted_class = 'on_time') AS n_on_time, count(*) FILTER (predicted_class = '+30') AS n_30,
    count(*) FILTER (predicted_class = '+60') AS n_60, count(*) FILTER (predicted_class = '+90') AS n_90,
    list_sum(list(monto ORDER BY coalesce(score, 0) DESC, factura_id)[:10]) / greatest(sum(monto), 1)
        AS concentracion_top10
FROM ${active_invoices} JOIN clientes USING (cliente_id) LEFT JOIN ${scores_at_cut} USING (factura_id)
GROUP BY estado_corte
