SELECT cluster, count(*) AS n_clientes, avg(riesgo_0_100) AS riesgo_medio, min(riesgo_0_100) AS riesgo_min,
    max(riesgo_0_100) AS riesgo_max, avg(r.rating_estrellas) AS rating_promedio,
    count(*) FILTER (r.rating_estrellas = 1) AS estrellas_1, count(*) FILTER (r.rating_estrellas = 2) AS estrellas_2,
    count(*) FILTER (r.rating_estrellas = 3) AS estrellas_3, count(*) FILTER (r.rating_estrellas = 4) AS estrellas_4,
    count(*) FILTER (r.rating_estrellas = 5) AS estrellas_5,
    (6 - greatest(ceil(round(riesgo_medio, 2) / 20), 1))::INT AS rating_cluster,
    row_number() OVER (ORDER BY riesgo_medio DESC, cluster)::INT AS rango_riesgo,
    CASE WHEN n_clientes <= 5 THEN 'Clientes atipicos de bajo volumen'
         WHEN rango_riesgo = 1 THEN 'Clientes de alto riesgo operativo'
         WHEN rango_riesgo = count(*) OVER () THEN 'Clientes preventivos o de menor riesgo'
         ELSE 'Clientes recurrentes de comportamiento general' END AS tipo_cliente
FROM ${client_risk_rating} r JOIN segmentos_cliente USING (cliente_id)
GROUP BY cluster
