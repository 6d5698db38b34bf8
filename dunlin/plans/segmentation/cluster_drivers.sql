WITH cells AS (
    SELECT *, avg(raw) OVER (PARTITION BY feature) AS global_mean,
        median(raw) OVER (PARTITION BY feature) AS global_median
    FROM ${client_values} JOIN ${client_cluster_matrix} USING (cliente_id, feature)
)
SELECT cluster, feature, avg(raw) AS cluster_mean, median(raw) AS cluster_median, global_mean, global_median,
    if(abs(global_mean) > 1e-8, cluster_mean / global_mean, NULL) AS ratio, avg(valor) AS centroide,
    if(round(centroide, 9) > 0, 'alto', 'bajo') AS direccion,
    row_number() OVER (PARTITION BY cluster ORDER BY round(abs(centroide), 9) DESC, feature)::INT AS rango
FROM cells JOIN segmentos_cliente USING (cliente_id)
GROUP BY cluster, feature, global_mean, global_median
