WITH shown AS (
    SELECT *, coalesce(fecha_pago_real <= DATE '2023-01-30', false) AS paid,
        CASE WHEN estado_factura IN ('anulada', 'castigada') THEN estado_factura
             WHEN paid THEN 'pagada' ELSE 'abierta' END AS state
    FROM facturas WHERE fecha_emision <= DATE '2023-01-30'
)
SELECT factura_id, cliente_id, state AS estado_factura,
    CASE WHEN paid THEN 'paid' WHEN fecha_vencimiento < DATE '2023-01-30' THEN 'overdue' ELSE 'preventive' END
        AS estado_corte,
    if(paid, fecha_pago_real, NULL) AS fecha_pago_real, if(paid, dias_mora_real, NULL) AS dias_mora_real,
    if(paid, target_mora, NULL) AS target_mora, if(paid, saldo_pendiente, monto) AS saldo_pendiente,
    greatest(if(paid, shown.fecha_pago_real, DATE '2023-01-30') - fecha_vencimiento, 0)::INT AS dias_mora_observable,
    if(state = 'abierta', row_number() OVER (PARTITION BY state ORDER BY fecha_vencimiento, factura_id), NULL)
        AS orden_cobro
FROM shown
