WITH updates AS (
    SELECT solicitud_id, enviada_at, recurso_id AS promesa_id, body ->> 'estado_promesa' AS state,
        coalesce((body ->> 'se_cumplio')::BOOLEAN, state = 'cumplida') AS kept,
        bien_formada AND state IN ('activa', 'cumplida', 'incumplida', 'reemplazada', 'cancelada') AS accepted
    FROM ${checked_requests} WHERE tipo = 'editar_promesa'
)
SELECT promesa_id, coalesce(arg_max(state, solicitud_id) FILTER (accepted), p.estado_promesa) AS estado_promesa,
    coalesce(arg_max(kept, solicitud_id) FILTER (accepted), p.se_cumplio) AS se_cumplio,
    coalesce(arg_max(enviada_at, solicitud_id) FILTER (accepted), p.updated_at) AS updated_at,
    count(*) FILTER (accepted) AS n_aceptadas, count(*) FILTER (NOT accepted) AS n_rechazadas
FROM promesas_pago p LEFT JOIN updates USING (promesa_id)
GROUP BY promesa_id, p.estado_promesa, p.se_cumplio, p.updated_at
