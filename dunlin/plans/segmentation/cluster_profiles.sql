SELECT cluster, feature, avg(raw) AS media,
    coalesce((media - avg(media) OVER across) / nullif(stddev_pop(media) OVER across, 0), 0) AS z_entre_grupos
FROM ${client_values} JOIN segmentos_cliente USING (cliente_id)
GROUP BY cluster, feature
WINDOW across AS (PARTITION BY feature)
