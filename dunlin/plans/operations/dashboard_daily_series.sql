SELECT fecha_corte, count(factura_id) AS facturas_activas, coalesce(sum(monto), 0) AS monto_pendiente,
    coalesce(sum(monto) FILTER (fecha_vencimiento < fecha_corte), 0) AS monto_vencido,
    count(DISTINCT cliente_id) FILTER (fecha_vencimiento < fecha_corte) AS clientes_con_monto_vencido,
    (SELECT count(*) FROM promesas_pago p WHERE fecha_corte BETWEEN fecha_promesa AND fecha_compromiso
        AND (estado_promesa = 'activa' OR make_timestamp(epoch_us(p.updated_at))::DATE > fecha_corte))
        AS promesas_activas
FROM (SELECT unnest(generate_series(DATE '2021-04-01', DATE '2023-03-31', INTERVAL 1 DAY))::DATE AS fecha_corte)
LEFT JOIN (FROM facturas WHERE estado_factura NOT IN ('anulada', 'castigada'))
  ON fecha_emision <= fecha_corte AND coalesce(fecha_pago_real, DATE 'infinity') > fecha_corte
GROUP BY fecha_corte
