WITH logged AS (
    SELECT *, if(regexp_replace(feature, '_(mean|max|sum)$', '') IN ('monto', 'monto_promedio_hist', 'ratio_monto',
        'promesas_total', 'num_promesas_rotas', 'num_gestiones_factura', 'dias_mora_observable', 'num_no_contesta_cons',
        'dias_hasta_vence_pos', 'dias_desde_ultima_gestion'), ln(1 + greatest(raw, 0)), raw) AS x
    FROM ${client_values}
), scales AS (
    SELECT feature, median(x) AS centre, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM logged GROUP BY feature HAVING min(x) < max(x)
)
SELECT cliente_id, feature, (x - centre) / if(iqr < 1e-9, 1, iqr) AS valor FROM logged JOIN scales USING (feature)
