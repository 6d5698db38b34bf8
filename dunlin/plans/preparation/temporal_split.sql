WITH invoices AS (
    SELECT factura_id, max(fecha_corte) AS ultimo_corte, count(*) AS n_filas
    FROM features_ml GROUP BY factura_id HAVING ultimo_corte IS NOT NULL
)
SELECT factura_id, ultimo_corte,
    DATE '1970-01-01' + floor(quantile_cont(ultimo_corte - DATE '1970-01-01', 0.7) OVER () + 1e-6)::INT AS umbral,
    if(ultimo_corte <= umbral, 'pasado', 'futuro') AS periodo, n_filas
FROM invoices
