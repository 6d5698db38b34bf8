WITH counts AS (
    SELECT count(*) - count(DISTINCT t) AS duplicados_exactos,
        count(*) - count(DISTINCT (factura_id, num_corte)) AS duplicados_factura_corte,
        (SELECT count(*) FROM (SELECT 1 FROM features_ml GROUP BY factura_id HAVING count(DISTINCT [target_mora]) > 1))
            AS target_inconsistente,
        count(*) FILTER (fecha_corte IS NULL) AS fechas_nulas,
        count(*) FILTER (monto <= 0) AS monto_no_positivo,
        count(*) FILTER (antiguedad_meses <= 0) AS antiguedad_no_positiva,
        count(*) FILTER (condicion_dias IS NULL OR condicion_dias NOT IN (30, 45, 60, 90)) AS condicion_invalida,
        count(*) FILTER (target_mora IS NULL) AS target_nulos,
        count(*) FILTER (target_mora NOT IN ('on_time', '+30', '+60', '+90')) AS target_invalido,
        count(*) FILTER (sector_retail + sector_manufactura + sector_servicios + sector_construccion + sector_agro
            + sector_tecnologia + sector_salud + sector_transporte != 1) AS sector_invalido,
        count(*) FILTER (t.tasa_cumplimiento NOT BETWEEN 0 AND 1) AS tasa_cumplimiento,
        count(*) FILTER (t.tasa_contacto_cliente NOT BETWEEN 0 AND 1) AS tasa_contacto_cliente,
        count(*) FILTER (t.tasa_cumpl_promesas NOT BETWEEN 0 AND 1) AS tasa_cumpl_promesas,
        count(*) FILTER (if(num_corte = 0, dias_desde_ultima_gestion IS NOT NULL OR ultimo_resultado_enc IS NOT NULL,
            dias_desde_ultima_gestion IS NULL OR ultimo_resultado_enc IS NULL)) AS nulos_estructurales,
        count(*) FILTER (num_corte != num_gestiones_factura) AS num_corte_distinto,
        count(*) FILTER (dias_hasta_vence != condicion_dias - dias_desde_emision) AS dias_distintos
    FROM features_ml t
)
SELECT validacion, if(evidencia = 0, 'Cumple', 'Revisar') AS estado, evidencia
FROM counts UNPIVOT (evidencia FOR validacion IN (COLUMNS(*)))
