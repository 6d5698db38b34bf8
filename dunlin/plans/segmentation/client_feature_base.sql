WITH snapshots AS (
    SELECT *, list_where(
        ['retail', 'manufactura', 'servicios', 'construccion', 'agro', 'tecnologia', 'salud', 'transporte'],
        [sector_retail > 0, sector_manufactura > 0, sector_servicios > 0, sector_construccion > 0, sector_agro > 0,
         sector_tecnologia > 0, sector_salud > 0, sector_transporte > 0]) AS flagged,
        if(len(flagged) = 1, flagged[1], 'sin_sector_unico') AS sector
    FROM ${prepared_snapshots}
), summaries AS (
    SELECT cliente_id,
        avg(COLUMNS(['monto', 'condicion_dias', 'antiguedad_meses', 'mora_promedio_hist', 'mora_ultimo_tramo',
            'monto_promedio_hist', 'ratio_monto', 'dias_desde_ultima_gestion', 'dias_hasta_vence',
            'dias_mora_observable', 'dias_hasta_vence_pos', 'intensidad_gestion', 'friccion_contacto',
            'tasa_cumplimiento', 'tasa_contacto_cliente', 'tasa_cumpl_promesas', 'ratio_promesas_rotas',
            'num_facturas_prev', 'moras_consecutivas', 'num_gestiones_factura', 'num_no_contesta_cons',
            'num_promesas_rotas', 'promesas_total', 'tiene_disputa_activa', 'tiene_promesa_activa',
            'sin_gestion_previa', 'esta_vencida_al_corte', 'cliente_nuevo'])) AS "\0_mean",
        max(COLUMNS(['monto', 'condicion_dias', 'antiguedad_meses', 'mora_promedio_hist', 'mora_ultimo_tramo',
            'monto_promedio_hist', 'ratio_monto', 'dias_desde_ultima_gestion', 'dias_hasta_vence',
            'dias_mora_observable', 'dias_hasta_vence_pos', 'intensidad_gestion', 'friccion_contacto']))::DOUBLE
            AS "\0_max",
        sum(COLUMNS(['num_facturas_prev', 'moras_consecutivas', 'num_gestiones_factura', 'num_no_contesta_cons',
            'num_promesas_rotas', 'promesas_total']))::DOUBLE AS "\0_sum",
        count(DISTINCT factura_id) AS n_facturas_total, count(*) AS n_cortes_total
    FROM snapshots GROUP BY cliente_id
), sectors AS (
    SELECT cliente_id, first(sector ORDER BY votes DESC, sector) AS sector_dominante_modal
    FROM (SELECT cliente_id, sector, count(*) AS votes FROM snapshots GROUP BY ALL) GROUP BY cliente_id
)
SELECT cliente_id, coalesce(COLUMNS('.*_(?:mean|max|sum)$'), median(COLUMNS('.*_(?:mean|max|sum)$')) OVER ()) AS "\0",
    n_facturas_total, n_cortes_total, sector_dominante_modal
FROM summaries JOIN sectors USING (cliente_id)
