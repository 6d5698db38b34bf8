WITH counts AS (
    SELECT
        (SELECT count(*) - count(DISTINCT t) FROM clientes t) AS clientes_duplicate_rows,
        (SELECT count(*) - count(DISTINCT t) FROM facturas t) AS facturas_duplicate_rows,
        (SELECT count(*) - count(DISTINCT t) FROM gestiones t) AS gestiones_duplicate_rows,
        (SELECT count(*) - count(DISTINCT t) FROM promesas_pago t) AS promesas_pago_duplicate_rows,
        (SELECT count(*) - count(DISTINCT t) FROM features_ml t) AS features_ml_duplicate_rows,
        (SELECT count(*) FROM facturas ANTI JOIN clientes USING (cliente_id)) AS factura_cliente_fk_missing,
        (SELECT count(*) FROM gestiones ANTI JOIN facturas USING (factura_id)) AS gestion_factura_fk_missing,
        (SELECT count(*) FROM promesas_pago ANTI JOIN gestiones USING (gestion_id)) AS promesa_gestion_fk_missing,
        (SELECT count(*) FROM promesas_pago ANTI JOIN facturas USING (factura_id)) AS promesa_factura_fk_missing,
        (SELECT count(*) FROM facturas WHERE fecha_vencimiento < fecha_emision) AS fact_venc_before_emision,
        (SELECT count(*) FROM facturas WHERE fecha_pago_real < fecha_emision) AS fact_pago_before_emision,
        (SELECT count(*) FROM facturas WHERE target_mora != CASE
            WHEN dias_mora_real <= 0 THEN 'on_time' WHEN dias_mora_real <= 30 THEN '+30'
            WHEN dias_mora_real <= 60 THEN '+60' WHEN dias_mora_real > 60 THEN '+90' END) AS target_mismatch,
        (SELECT count(*) FROM gestiones JOIN facturas USING (factura_id)
         WHERE fecha_gestion < fecha_emision) AS gest_before_emision,
        (SELECT count(*) FROM gestiones JOIN facturas USING (factura_id)
         WHERE fecha_gestion > fecha_pago_real) AS gest_after_pago,
        (SELECT count(*) FROM ${coded_contacts}
         WHERE contacto_exitoso AND (silent OR code IS NULL)) AS bad_result_when_contact,
        (SELECT count(*) FROM ${coded_contacts}
         WHERE NOT contacto_exitoso AND NOT silent) AS bad_result_when_no_contact,
        (SELECT count(*) FROM (SELECT 1 FROM features_ml GROUP BY factura_id HAVING count(DISTINCT target_mora) > 1))
            AS target_no_unico
)
SELECT validacion, if(evidencia = 0, 'Cumple', 'Revisar') AS estado, evidencia
FROM counts UNPIVOT (evidencia FOR validacion IN (COLUMNS(*)))
