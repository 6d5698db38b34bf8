WITH earlier AS (
    SELECT i.factura_id AS id, i.fecha_emision AS issued, e.factura_id, e.fecha_pago_real
    FROM facturas i JOIN facturas e USING (cliente_id)
    WHERE (e.fecha_emision, e.factura_id) < (i.fecha_emision, i.factura_id)
), contacts AS (
    SELECT id, avg(contacto_exitoso::INT) AS rate
    FROM earlier JOIN gestiones USING (factura_id) WHERE fecha_gestion <= issued GROUP BY id
), promises AS (
    SELECT id, count(*) AS total,
        count(*) FILTER ((fecha_pago_real <= issued OR fecha_compromiso < issued) AND NOT se_cumplio) AS broken,
        avg(se_cumplio::INT) FILTER (fecha_pago_real <= issued OR fecha_compromiso < issued) AS rate
    FROM earlier JOIN promesas_pago USING (factura_id) WHERE fecha_promesa <= issued GROUP BY id
)
SELECT factura_id, coalesce(c.rate, 0.5) AS tasa_contacto_cliente, coalesce(total, 0)::INT AS promesas_total,
    coalesce(broken, 0)::INT AS num_promesas_rotas, coalesce(p.rate, 1) AS tasa_cumpl_promesas
FROM facturas LEFT JOIN contacts c ON c.id = factura_id LEFT JOIN promises p ON p.id = factura_id
