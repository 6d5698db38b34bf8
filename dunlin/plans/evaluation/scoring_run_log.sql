WITH active AS (
    SELECT fecha_corte, factura_id
    FROM (SELECT DISTINCT fecha_corte FROM predicciones_factura) JOIN facturas
      ON fecha_emision <= fecha_corte AND coalesce(fecha_pago_real, DATE 'infinity') > fecha_corte
    WHERE estado_factura NOT IN ('anulada', 'castigada')
)
SELECT p.fecha_corte, modelo_version, count(*) AS n_predicciones,
    count(DISTINCT p.factura_id) AS total_facturas_evaluadas, min(created_at) AS primera_at,
    max(created_at) AS ultima_at, (SELECT count(*) FROM active WHERE active.fecha_corte = p.fecha_corte) AS n_activas,
    count(DISTINCT a.factura_id) AS n_activas_evaluadas
FROM predicciones_factura p LEFT JOIN active a USING (fecha_corte, factura_id)
GROUP BY p.fecha_corte, modelo_version
