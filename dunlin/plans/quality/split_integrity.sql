WITH listed AS (
    SELECT factura_id, count(*) AS n, count(DISTINCT conjunto) AS sides FROM division_facturas GROUP BY ALL
), present AS (
    SELECT factura_id, count(*) AS n FROM features_ml GROUP BY ALL
), judged AS (
    SELECT factura_id, coalesce(listed.n, 0) AS n_listas, coalesce(present.n, 0) AS n_filas,
        sides = 2 AS compartida, n_listas > sides AS repetida, n_filas = 0 AS extra, n_listas = 0 AS sin_asignar
    FROM listed FULL JOIN present USING (factura_id)
)
SELECT factura_id, problema, n_listas, n_filas
FROM judged UNPIVOT (holds FOR problema IN (compartida, repetida, extra, sin_asignar))
WHERE holds
