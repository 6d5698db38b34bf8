WITH decided AS (
    SELECT p.*,
        estado_promesa = 'activa' AND fecha_promesa <= DATE '2023-03-31' AND f.factura_id IS NOT NULL AS is_open,
        if(fecha_pago_real <= DATE '2023-03-31', fecha_pago_real, NULL) AS paid_on,
        EXISTS (
            FROM promesas_pago later
            WHERE later.factura_id = p.factura_id AND later.estado_promesa != 'cancelada'
              AND (later.fecha_promesa, later.promesa_id) > (p.fecha_promesa, p.promesa_id)
              AND later.fecha_promesa <= least(DATE '2023-03-31', p.fecha_compromiso)
        ) AS is_replaced
    FROM promesas_pago p LEFT JOIN facturas f ON f.factura_id = p.factura_id
), closed AS (
    SELECT *,
        CASE WHEN NOT is_open THEN estado_promesa
             WHEN paid_on <= fecha_compromiso THEN 'cumplida'
             WHEN paid_on > fecha_compromiso THEN 'incumplida'
             WHEN is_replaced THEN 'reemplazada'
             WHEN fecha_compromiso < DATE '2023-03-31' THEN 'incumplida'
             ELSE 'activa' END AS state,
        if(is_open, state = 'cumplida', se_cumplio) AS kept
    FROM decided
)
SELECT promesa_id, factura_id, cliente_id, closed.estado_promesa AS estado_anterior, state AS estado_promesa,
    kept AS se_cumplio, state != closed.estado_promesa OR kept != closed.se_cumplio AS cambio
FROM closed
