SELECT s.*, f.cliente_id, monto, condicion_dias, antiguedad_meses, tiene_garantia::INT AS tiene_garantia,
    if(sector = 'retail', 1, 0) AS sector_retail, if(sector = 'manufactura', 1, 0) AS sector_manufactura,
    if(sector = 'servicios', 1, 0) AS sector_servicios, if(sector = 'construccion', 1, 0) AS sector_construccion,
    if(sector = 'agro', 1, 0) AS sector_agro, if(sector = 'tecnologia', 1, 0) AS sector_tecnologia,
    if(sector = 'salud', 1, 0) AS sector_salud, if(sector = 'transporte', 1, 0) AS sector_transporte,
    p.* EXCLUDE (factura_id), c.* EXCLUDE (factura_id), target_mora
FROM ${invoice_cut_states} s
JOIN facturas f USING (factura_id)
JOIN ${payment_history_at_issue} p USING (factura_id)
JOIN ${collection_history_at_issue} c USING (factura_id)
LEFT JOIN clientes USING (cliente_id)
