WITH ranked AS (
    SELECT modelo_version, actual_class != 'on_time' AS late, count(*) OVER (PARTITION BY modelo_version) AS n,
        row_number() OVER (PARTITION BY modelo_version ORDER BY score DESC, prediccion_id) AS place
    FROM ${judged_predictions}
), tops AS (
    SELECT *, ceil(n * top_pct / 100)::BIGINT AS n_top FROM (SELECT *, unnest([10, 20, 30]) AS top_pct FROM ranked)
)
SELECT modelo_version, top_pct, n, n_top, count(*) FILTER (late AND place <= n_top) AS n_capturadas,
    n_capturadas / nullif(count(*) FILTER (late), 0) AS captura, captura * n / n_top AS lift
FROM tops GROUP BY modelo_version, top_pct, n, n_top
