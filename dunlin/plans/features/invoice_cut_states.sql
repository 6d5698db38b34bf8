WITH contacts AS ${coded_contacts}, cuts AS (
    SELECT factura_id, 0 AS num_corte, fecha_emision AS fecha_corte FROM facturas
    UNION ALL SELECT factura_id, place::INT, fecha_gestion FROM contacts
), seen AS (
    SELECT c.*, count(place) AS n,
        list(fecha_gestion ORDER BY place DESC) AS dates,
        first(code ORDER BY place DESC) AS code,
        coalesce(max(place) FILTER (NOT silent), 0) AS answered,
        arg_max(resultado, place) FILTER (contacto_exitoso) AS reached
    FROM cuts c LEFT JOIN contacts g ON g.factura_id = c.factura_id AND fecha_gestion <= fecha_corte
    GROUP BY ALL
)
SELECT factura_id, num_corte, fecha_corte, n::INT AS num_gestiones_factura,
    (dates[1] - coalesce(dates[2], fecha_emision))::INT AS dias_desde_ultima_gestion,
    code AS ultimo_resultado_enc,
    (n - answered)::INT AS num_no_contesta_cons,
    if(reached = 'disputa_monto', 1, 0) AS tiene_disputa_activa,
    if((fecha_pago_real IS NULL OR fecha_pago_real > fecha_corte) AND fecha_corte < (
        SELECT arg_max(fecha_compromiso, (fecha_promesa, promesa_id)) FROM promesas_pago p
        WHERE p.factura_id = seen.factura_id AND fecha_promesa <= fecha_corte), 1, 0) AS tiene_promesa_activa,
    (fecha_corte - fecha_emision)::INT AS dias_desde_emision,
    (fecha_vencimiento - fecha_corte)::INT AS dias_hasta_vence
FROM seen JOIN facturas USING (factura_id)
