SELECT DATE '2023-01-30' AS fecha_corte, (SELECT count(*) FROM facturas) AS total_facturas,
    count(*) AS facturas_activas, coalesce(sum(monto), 0) AS monto_pendiente,
    coalesce(sum(monto) FILTER (estado_corte = 'overdue'), 0) AS monto_vencido,
    count(DISTINCT cliente_id) FILTER (estado_corte = 'overdue') AS clientes_con_monto_vencido,
    (SELECT count(*) FROM promesas_pago p WHERE DATE '2023-01-30' BETWEEN fecha_promesa AND fecha_compromiso
        AND (estado_promesa = 'activa' OR p.updated_at >= TIMESTAMPTZ '2023-01-31 00:00:00+00')) AS promesas_activas,
    count(*) FILTER (estado_factura = 'en_disputa' AND updated_at < TIMESTAMPTZ '2023-01-31 00:00:00+00')
        AS facturas_en_disputa
FROM ${active_invoices}
