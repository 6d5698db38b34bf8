-- Prepared snapshots with a valid class whose invoice is listed on exactly one side.
SELECT *
FROM ${prepared_snapshots}
JOIN (SELECT factura_id, min(conjunto) AS conjunto FROM division_facturas d
      GROUP BY factura_id HAVING count(DISTINCT d.conjunto) = 1) USING (factura_id)
WHERE target_mora IN ('on_time', '+30', '+60', '+90')
