-- The invoices that have live features at the default cut.
SELECT *, DATE '2023-01-30' AS fecha_corte
FROM facturas JOIN clientes USING (cliente_id)
WHERE fecha_emision <= DATE '2023-01-30'
