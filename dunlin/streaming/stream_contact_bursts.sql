WITH starts AS (
    SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY cliente_id ORDER BY created_at))
        > 1800000000 AS after_pause
    FROM gestiones
)
SELECT cliente_id, min(created_at) AS inicio, max(created_at) AS fin, count(*) AS n_gestiones,
    count(*) FILTER (contacto_exitoso) AS n_exitosas
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cliente_id ORDER BY created_at) AS burst FROM starts)
GROUP BY cliente_id, burst
