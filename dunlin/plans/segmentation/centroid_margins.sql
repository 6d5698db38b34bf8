WITH cells AS MATERIALIZED (
    FROM ${client_cluster_matrix} JOIN segmentos_cliente USING (cliente_id)
), distances AS (
    SELECT cliente_id, cluster, other, sqrt(sum(pow(valor - centre, 2))) AS distance
    FROM cells JOIN (SELECT cluster AS other, feature, avg(valor) AS centre FROM cells GROUP BY ALL) USING (feature)
    GROUP BY ALL
), margins AS (
    SELECT cliente_id, cluster, first(other ORDER BY distance, other) AS cluster_cercano,
        max(distance) FILTER (other = cluster) AS distancia_propia, min(distance) AS distancia_1,
        list(distance ORDER BY distance)[2] AS distancia_2, distancia_2 - distancia_1 AS margen,
        margen / nullif(distancia_2, 0) AS margen_relativo,
        row_number() OVER (PARTITION BY cluster ORDER BY round(distancia_propia, 9), cliente_id) <= 3 AS typical
    FROM distances GROUP BY cliente_id, cluster
)
SELECT * EXCLUDE (typical),
    CASE WHEN typical THEN 'representativo'
         WHEN row_number() OVER (PARTITION BY cluster, typical ORDER BY round(margen, 9), cliente_id) <= 3
             THEN 'frontera' END AS ejemplo
FROM margins
