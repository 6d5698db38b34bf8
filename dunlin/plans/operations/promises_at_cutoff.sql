SELECT promesa_id, factura_id,
    row_number() OVER (PARTITION BY factura_id ORDER BY fecha_promesa, promesa_id)::INT AS orden,
    fecha_promesa, fecha_compromiso, if(hidden, 'activa', p.estado_promesa) AS estado_promesa,
    if(hidden, false, p.se_cumplio) AS se_cumplio,
    (hidden OR p.estado_promesa = 'activa') AND fecha_compromiso < DATE '2023-01-30' AS vencida
FROM (SELECT *, updated_at >= TIMESTAMPTZ '2023-01-31 00:00:00+00' AS hidden FROM promesas_pago) p
WHERE fecha_promesa <= DATE '2023-01-30' AND factura_id IN (SELECT factura_id FROM facturas)
