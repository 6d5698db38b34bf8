-- Standing predictions made before their invoice was paid, with the class that it really had.
SELECT p.* EXCLUDE (cliente_id), f.cliente_id, f.fecha_vencimiento, f.target_mora AS actual_class
FROM ${scored_predictions} p JOIN facturas f USING (factura_id)
WHERE stands AND f.fecha_pago_real > p.fecha_corte AND f.target_mora IN ('on_time', '+30', '+60', '+90')
