SELECT coalesce(trade, 'TOTAL') AS sector, coalesce(queue, 'TOTAL') AS estado_corte, coalesce(band, 'TOTAL') AS nivel,
    count(*) AS n_facturas, count(DISTINCT cliente_id) AS n_clientes, coalesce(sum(monto), 0) AS monto
FROM (SELECT cliente_id, monto, coalesce(sector, 'sin_cliente') AS trade, estado_corte AS queue,
          coalesce(nivel, 'sin_score') AS band
      FROM ${active_invoices} LEFT JOIN clientes USING (cliente_id) LEFT JOIN ${scores_at_cut} USING (factura_id))
GROUP BY ROLLUP (trade, queue, band)
