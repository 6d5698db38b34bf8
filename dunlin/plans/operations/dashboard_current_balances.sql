SELECT DATE '2023-03-31' AS fecha_corte, count(*) AS total_facturas,
    count(*) FILTER (estado_factura = 'abierta') AS facturas_activas,
    coalesce(sum(saldo_pendiente), 0) AS monto_pendiente,
    coalesce(sum(saldo_pendiente) FILTER (overdue), 0) AS monto_vencido,
    count(DISTINCT cliente_id) FILTER (overdue) AS clientes_con_monto_vencido,
    (SELECT count(*) FROM promesas_pago WHERE estado_promesa = 'activa') AS promesas_activas,
    count(*) FILTER (estado_factura = 'en_disputa') AS facturas_en_disputa
FROM (SELECT *, estado_factura = 'abierta' AND fecha_vencimiento < DATE '2023-03-31' AS overdue FROM facturas)
