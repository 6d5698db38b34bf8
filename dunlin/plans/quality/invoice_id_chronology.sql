SELECT factura_id, fecha_emision, lag(factura_id) OVER numbering AS anterior_id,
    lag(fecha_emision) OVER numbering AS fecha_anterior, (fecha_anterior - fecha_emision)::INT AS dias_retroceso
FROM facturas
WHERE regexp_matches(factura_id, '[0-9]')
WINDOW numbering AS (ORDER BY regexp_extract(factura_id, '[0-9]+')::HUGEINT, factura_id)
QUALIFY dias_retroceso > 0
