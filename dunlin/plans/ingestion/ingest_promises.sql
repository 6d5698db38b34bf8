WITH sent AS (
    SELECT solicitud_id, bien_formada, body ->> 'gestion_id' AS gestion_id,
        (body ->> 'fecha_compromiso')::DATE AS fecha_compromiso
    FROM ${checked_requests} WHERE tipo = 'crear_promesa'
), judged AS (
    SELECT *,
        CASE WHEN NOT bien_formada THEN 'malformed'
             WHEN resultado IS NULL THEN 'unknown_contact'
             WHEN resultado != 'promesa_de_pago' THEN 'not_a_promise'
             WHEN gestion_id IN (SELECT gestion_id FROM promesas_pago) OR solicitud_id > min(solicitud_id)
                 FILTER (fecha_compromiso >= fecha_gestion) OVER (PARTITION BY gestion_id) THEN 'duplicate'
             WHEN fecha_compromiso < fecha_gestion THEN 'bad_date'
             ELSE 'accepted' END AS outcome
    FROM sent LEFT JOIN gestiones USING (gestion_id)
), added AS (
    SELECT solicitud_id,
        printf('PROAPP%06d', (SELECT count(*) FROM promesas_pago) + row_number() OVER (ORDER BY solicitud_id))
            AS promesa_id,
        gestion_id, factura_id, cliente_id, fecha_gestion AS fecha_promesa, fecha_compromiso, 'activa' AS estado_promesa
    FROM judged WHERE outcome = 'accepted'
)
SELECT solicitud_id, outcome, added.* EXCLUDE (solicitud_id) FROM judged LEFT JOIN added USING (solicitud_id)
