-- For each row of a table "wanted" (an invoice and its fecha_corte) that the enclosing query defines.
WITH paid AS (
    SELECT *, coalesce(dias_mora_real, 0) AS late, row_number() OVER (ORDER BY fecha_emision, factura_id) AS place
    FROM facturas WHERE fecha_pago_real IS NOT NULL
), pairs AS (
    SELECT w.factura_id, fecha_corte, w.monto AS own, h.monto, late, place,
        max(place) FILTER (late <= 0) OVER (PARTITION BY w.factura_id, fecha_corte) AS last_not_late
    FROM wanted w LEFT JOIN paid h
      ON h.cliente_id = w.cliente_id AND h.fecha_emision < w.fecha_emision AND h.fecha_pago_real <= fecha_corte
)
SELECT factura_id, fecha_corte,
    count(place)::INT AS num_facturas_prev,
    coalesce(avg(monto), own) AS monto_promedio_hist,
    own / greatest(monto_promedio_hist, 1) AS ratio_monto,
    coalesce(avg(late), 0) AS mora_promedio_hist,
    coalesce(arg_max(late, place), 0)::DOUBLE AS mora_ultimo_tramo,
    coalesce(avg((late = 0)::INT), 1) AS tasa_cumplimiento,
    count(*) FILTER (place > coalesce(last_not_late, 0))::INT AS moras_consecutivas
FROM pairs
GROUP BY factura_id, fecha_corte, own
