WITH payments AS (
    SELECT factura_id, count(*) AS n, arg_min(day, solicitud_id) AS first_day, arg_max(day, solicitud_id) AS last_day
    FROM (SELECT solicitud_id, body ->> 'factura_id' AS factura_id, try_cast(body ->> 'fecha_pago' AS DATE) AS day
          FROM ${checked_requests} WHERE tipo = 'registrar_pago')
    JOIN facturas USING (factura_id) WHERE day >= fecha_emision GROUP BY factura_id
), settled AS (
    SELECT factura_id, count(*) FILTER (first_day <= fecha_compromiso) AS kept,
        count(*) FILTER (first_day > fecha_compromiso) AS broken
    FROM promesas_pago JOIN payments USING (factura_id) WHERE estado_promesa = 'activa' GROUP BY factura_id
)
SELECT factura_id, if(n > 0, 'pagada', estado_factura) AS estado_factura,
    coalesce(last_day, fecha_pago_real) AS fecha_pago_real, if(n > 0, 0, saldo_pendiente) AS saldo_pendiente,
    if(n > 0, greatest(last_day - fecha_vencimiento, 0), dias_mora_real)::INT AS dias_mora_real,
    coalesce(n, 0) AS n_pagos, coalesce(kept, 0) AS promesas_cumplidas, coalesce(broken, 0) AS promesas_incumplidas
FROM facturas LEFT JOIN payments USING (factura_id) LEFT JOIN settled USING (factura_id)
