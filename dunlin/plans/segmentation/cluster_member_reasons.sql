SELECT cliente_id, cluster, feature, rango, direccion, raw AS valor, global_mean,
    if(abs(global_mean) > 1e-8, raw / global_mean, NULL) AS ratio
FROM ${client_values} JOIN segmentos_cliente USING (cliente_id) JOIN ${cluster_drivers} USING (cluster, feature)
WHERE rango <= 6
