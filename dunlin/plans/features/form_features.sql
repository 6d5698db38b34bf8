WITH judged AS (
    SELECT *,
        CASE WHEN fecha_emision IS NULL OR fecha_corte IS NULL OR monto IS NULL THEN 'missing_field'
             WHEN sector NOT IN ('retail', 'manufactura', 'servicios', 'construccion', 'agro', 'tecnologia', 'salud',
                                 'transporte') THEN 'bad_sector'
             ELSE 'ok' END AS outcome,
        coalesce(fecha_vencimiento, fecha_emision + coalesce(condicion_dias, 0)) AS due,
        if(monto_promedio_hist > 0, monto_promedio_hist, monto) AS usual
    FROM formularios
), worked AS (
    SELECT formulario_id,
        coalesce(sector, 'servicios') AS sector,
        coalesce(ultimo_resultado_enc, 'cod_nan') AS ultimo_resultado_enc,
        coalesce(nullif(condicion_dias, 0), due - fecha_emision)::INT AS condicion_dias,
        (due - fecha_corte)::INT AS dias_hasta_vence,
        greatest(fecha_corte - fecha_emision, 0)::INT AS dias_transcurridos_corte,
        if(fecha_ultima_gestion IS NULL, -1, greatest(fecha_corte - fecha_ultima_gestion, 0))::INT
            AS dias_desde_ultima_gestion,
        usual AS monto_promedio_hist,
        if(usual = 0, 1, monto / usual) AS ratio_monto,
        least(greatest(coalesce(COLUMNS('^tasa_.*'), 0.5), 0), 1) AS "\0",
        coalesce(num_gestiones_factura, 0) / (dias_transcurridos_corte + 1) AS intensidad_gestion,
        coalesce(num_no_contesta_cons, 0) / greatest(num_gestiones_factura, 1) AS friccion_contacto,
        coalesce(num_promesas_rotas, 0) / greatest(promesas_total, 1) AS ratio_promesas_rotas
    FROM judged WHERE outcome = 'ok'
)
SELECT formulario_id, outcome, worked.* EXCLUDE (formulario_id) FROM judged LEFT JOIN worked USING (formulario_id)
