WITH wanted AS (
    -- An imaginary invoice of each client, issued on the day after the cut.
    SELECT cliente_id AS factura_id, cliente_id, 0 AS monto, DATE '2023-01-31' AS fecha_emision,
        DATE '2023-01-30' AS fecha_corte
    FROM clientes
), labels(feature, label) AS (VALUES
    ('mora_promedio_hist_mean', 'mora historica'), ('mora_ultimo_tramo_mean', 'mora reciente'),
    ('dias_mora_observable_mean', 'dias de mora observables'), ('moras_consecutivas_mean', 'moras consecutivas'),
    ('ratio_promesas_rotas_mean', 'promesas rotas'), ('friccion_contacto_mean', 'friccion de contacto'),
    ('num_no_contesta_cons_mean', 'no contestacion'), ('tiene_disputa_activa_mean', 'disputas activas'),
    ('esta_vencida_al_corte_mean', 'facturas vencidas al corte'),
    ('tasa_cumplimiento_mean', 'bajo cumplimiento historico'), ('tasa_contacto_cliente_mean', 'baja contactabilidad'),
    ('tasa_cumpl_promesas_mean', 'bajo cumplimiento de promesas'),
    ('dias_hasta_vence_pos_mean', 'poco margen preventivo antes de vencer')
), reasons AS (
    SELECT cliente_id, string_agg(label, ' | ' ORDER BY rango) AS por_que_rating
    FROM ${rating_reasons} JOIN labels USING (feature) WHERE rango <= 4 GROUP BY cliente_id
), traits AS (
    SELECT cluster, string_agg(label, ' | ' ORDER BY rango) AS rasgos_cluster
    FROM ${labelled_drivers} WHERE rango <= 4 GROUP BY cluster
), standing AS (
    SELECT cliente_id, riesgo_0_100, r.rating_estrellas,
        CASE WHEN round(riesgo_0_100, 2) >= 80 THEN 'Critico' WHEN round(riesgo_0_100, 2) >= 60 THEN 'Alto'
             WHEN round(riesgo_0_100, 2) >= 40 THEN 'Medio' ELSE 'Bajo' END AS nivel_riesgo,
        por_que_rating, tipo_cliente, rasgos_cluster
    FROM ${client_risk_rating} r JOIN reasons USING (cliente_id) LEFT JOIN segmentos_cliente USING (cliente_id)
    LEFT JOIN ${cluster_ratings} USING (cluster) LEFT JOIN traits USING (cluster)
)
SELECT cliente_id,
    (SELECT count(*) FROM facturas f WHERE f.cliente_id = w.cliente_id AND f.fecha_emision <= w.fecha_corte)
        AS n_facturas,
    (SELECT count(*) FROM ${active_invoices} f WHERE f.cliente_id = w.cliente_id) AS n_activas,
    tasa_cumplimiento, mora_promedio_hist, moras_consecutivas, num_promesas_rotas, tasa_contacto_cliente,
    standing.* EXCLUDE (cliente_id)
FROM wanted w JOIN ${live_payment_history} USING (factura_id) JOIN ${live_collection_history} USING (factura_id)
LEFT JOIN standing USING (cliente_id)
