WITH screened AS (
    FROM ${snapshot_values}
    WHERE variable IN ('monto', 'monto_promedio_hist', 'ratio_monto', 'mora_promedio_hist', 'mora_ultimo_tramo',
        'tasa_cumplimiento', 'num_facturas_prev', 'moras_consecutivas', 'num_gestiones_factura', 'dias_desde_emision',
        'dias_hasta_vence', 'tasa_contacto_cliente', 'num_no_contesta_cons', 'num_promesas_rotas',
        'tasa_cumpl_promesas', 'promesas_total')
), fences AS (
    SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS limite_inferior, q3 + 1.5 * (q3 - q1) AS limite_superior
    FROM screened GROUP BY variable
)
SELECT fences.*, count(*) FILTER (x < limite_inferior - 1e-9 OR x > limite_superior + 1e-9) AS n_outliers,
    100 * n_outliers / count(*) AS pct_outliers,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS asimetria
FROM screened JOIN fences USING (variable)
GROUP BY fences.variable, q1, q3, limite_inferior, limite_superior
