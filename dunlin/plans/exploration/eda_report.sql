SELECT variable, count(x) AS n, avg(x) AS media, median(x) AS mediana, stddev_samp(x) AS desv_std, min(x) AS minimo,
    quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.10) AS p10,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.90) AS p90,
    quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS maximo,
    p75 - p25 AS iqr, media - mediana AS media_vs_mediana
FROM ${snapshot_values}
WHERE variable IN ('monto', 'condicion_dias', 'antiguedad_meses', 'num_facturas_prev', 'mora_promedio_hist',
    'tasa_cumplimiento', 'ratio_monto', 'num_gestiones_factura', 'dias_desde_emision', 'dias_hasta_vence',
    'num_promesas_rotas', 'tasa_cumpl_promesas', 'promesas_total')
GROUP BY variable
