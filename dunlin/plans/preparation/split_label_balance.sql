SELECT conjunto, target_mora, count(factura_id) AS filas,
    100 * filas / nullif(sum(filas) OVER side, 0) AS porcentaje_filas,
    count(DISTINCT factura_id) AS facturas,
    if(conjunto = 'train' AND filas > 0, sum(filas) OVER side / (sum(sign(filas)) OVER side * filas), NULL) AS peso
FROM (SELECT conjunto, unnest(['on_time', '+30', '+60', '+90']) AS target_mora
      FROM (SELECT unnest(['train', 'test']) AS conjunto))
LEFT JOIN ${labelled_rows} USING (conjunto, target_mora)
GROUP BY conjunto, target_mora
WINDOW side AS (PARTITION BY conjunto)
