SELECT factura_id, count(*) AS n_gestiones, max(fecha_gestion) AS ultima_fecha,
    arg_max(resultado, place) AS ultimo_resultado,
    (count(*) - coalesce(max(place) FILTER (NOT silent), 0))::INT AS num_no_contesta_cons,
    num_no_contesta_cons >= 3 AS revisar_datos
FROM ${coded_contacts}
GROUP BY factura_id
