WITH queues AS (
    SELECT cut, f.factura_id, score, row_number() OVER (
        PARTITION BY cut ORDER BY fecha_vencimiento < cut, coalesce(score, 0) DESC, f.factura_id) AS place
    FROM (SELECT *, unnest([DATE '2022-12-31', DATE '2023-01-30']) AS cut
          FROM facturas SEMI JOIN clientes USING (cliente_id)) f
    LEFT JOIN (FROM ${scored_predictions} WHERE stands) p ON p.factura_id = f.factura_id AND fecha_corte = cut
    WHERE fecha_emision <= cut AND (fecha_pago_real IS NULL OR fecha_pago_real > cut)
      AND estado_factura NOT IN ('anulada', 'castigada')
)
SELECT factura_id, CASE WHEN a.place IS NULL THEN 'entra' WHEN d.place IS NULL THEN 'sale' ELSE 'sigue' END AS cambio,
    a.score AS score_antes, d.score AS score_despues, round(d.score - a.score, 2) AS score_delta,
    a.place AS posicion_antes, d.place AS posicion_despues, a.place - d.place AS posicion_delta
FROM (FROM queues WHERE cut = DATE '2022-12-31') a
FULL JOIN (FROM queues WHERE cut = DATE '2023-01-30') d USING (factura_id)
