WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_emision, factura_id) AS place FROM facturas
), pairs AS (
    SELECT i.factura_id, i.monto AS own, e.place, e.monto, e.dias_mora_real,
        e.target_mora IS NOT DISTINCT FROM 'on_time' AS on_time,
        coalesce(e.fecha_pago_real <= i.fecha_emision, false) AS settled,
        row_number() OVER (PARTITION BY i.factura_id, settled ORDER BY e.place DESC) AS from_end
    FROM numbered i LEFT JOIN numbered e ON e.cliente_id = i.cliente_id AND e.place < i.place
)
SELECT factura_id,
    count(place)::INT AS num_facturas_prev,
    coalesce(avg(monto), own) AS monto_promedio_hist,
    if(monto_promedio_hist > 0, own / monto_promedio_hist, 1) AS ratio_monto,
    coalesce(avg(dias_mora_real) FILTER (settled), 0) AS mora_promedio_hist,
    coalesce(avg(dias_mora_real) FILTER (settled AND from_end <= 3), 0) AS mora_ultimo_tramo,
    coalesce(avg(on_time::INT) FILTER (settled), 1) AS tasa_cumplimiento,
    (count(place) - coalesce(max(place) FILTER (on_time OR NOT settled), 0))::INT AS moras_consecutivas
FROM pairs
GROUP BY factura_id, own
