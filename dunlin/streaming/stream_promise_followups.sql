SELECT promesa_id, g.gestion_id, factura_id, resultado, (fecha_gestion - fecha_promesa)::INT AS dias_desde_promesa,
    (fecha_compromiso - fecha_gestion)::INT AS dias_hasta_compromiso
FROM promesas_pago p JOIN gestiones g USING (factura_id)
WHERE fecha_gestion BETWEEN fecha_promesa AND fecha_compromiso AND g.gestion_id != p.gestion_id
