WITH cells AS ${labelled_values}, roles AS (
    SELECT variable,
        CASE WHEN variable IN ('monto', 'monto_promedio_hist', 'ratio_monto', 'mora_promedio_hist', 'mora_ultimo_tramo',
                 'num_gestiones_factura', 'dias_hasta_vence_pos', 'dias_mora_observable', 'num_no_contesta_cons',
                 'num_promesas_rotas', 'promesas_total', 'dias_transcurridos_corte') THEN 'log1p'
             WHEN bool_or(x NOT IN (0, 1)) THEN 'numeric' ELSE 'binary' END AS rol,
        if(rol = 'binary', (count(*) FILTER (x = 1) > count(*) FILTER (x = 0))::INT, median(x)) AS relleno,
        count(DISTINCT x) <= 1 AS constante
    FROM cells WHERE conjunto = 'train' GROUP BY variable
), transformed AS (
    SELECT *, if(rol = 'log1p', ln(1 + greatest(coalesce(x, relleno), 0)), coalesce(x, relleno)) AS y,
        if(conjunto = 'train', y, NULL) AS fitted
    FROM cells JOIN roles USING (variable)
)
SELECT variable, rol, relleno, if(rol = 'binary', 0, median(fitted)) AS centro,
    if(rol = 'binary', 1, coalesce(nullif(quantile_cont(fitted, 0.75) - quantile_cont(fitted, 0.25), 0), 1)) AS escala,
    constante, (avg(y) FILTER (conjunto = 'test') - centro) / escala AS media_test
FROM transformed
GROUP BY variable, rol, relleno, constante
