-- Invoices to collect at the default cut, with the queue that each belongs in.
SELECT *, if(fecha_vencimiento < DATE '2023-01-30', 'overdue', 'preventive') AS estado_corte
FROM facturas
WHERE fecha_emision <= DATE '2023-01-30'
  AND (fecha_pago_real IS NULL OR fecha_pago_real > DATE '2023-01-30')
  AND estado_factura NOT IN ('anulada', 'castigada')
