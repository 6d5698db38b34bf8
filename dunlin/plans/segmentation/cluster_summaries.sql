WITH sizes AS (
    SELECT cluster, sum(votes)::BIGINT AS n_clientes, n_clientes / sum(n_clientes) OVER () AS proporcion,
        first(sector_dominante_modal ORDER BY votes DESC, sector_dominante_modal) AS sector_modal
    FROM (SELECT cluster, sector_dominante_modal, count(*) AS votes
          FROM ${client_feature_base} JOIN segmentos_cliente USING (cliente_id) GROUP BY ALL)
    GROUP BY cluster
)
SELECT sizes.*,
    coalesce(array_to_string((list(label ORDER BY rango) FILTER (direccion = 'alto'))[:5], ' | '), '')
        AS variables_altas,
    coalesce(array_to_string((list(label ORDER BY rango) FILTER (direccion = 'bajo'))[:5], ' | '), '')
        AS variables_bajas
FROM sizes JOIN ${labelled_drivers} USING (cluster)
GROUP BY ALL
