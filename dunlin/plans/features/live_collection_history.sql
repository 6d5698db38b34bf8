-- For each row of a table "wanted" (an invoice and its fecha_corte) that the enclosing query defines.
SELECT w.factura_id, w.fecha_corte, own.*, reach.*, promises.*
FROM wanted w,
LATERAL (
    SELECT count(*)::INT AS num_gestiones_factura,
        coalesce(w.fecha_corte - max(fecha_gestion), -1)::INT AS dias_desde_ultima_gestion,
        'cod_' || coalesce(first(code ORDER BY place DESC)::VARCHAR, 'nan') AS ultimo_resultado_enc,
        (count(*) - coalesce(max(place) FILTER (NOT silent), 0))::INT AS num_no_contesta_cons,
        if(bool_or(resultado = 'disputa_monto'), 1, 0) AS tiene_disputa_activa
    FROM ${coded_contacts} g WHERE g.factura_id = w.factura_id AND fecha_gestion <= w.fecha_corte
) own,
LATERAL (
    SELECT coalesce(avg(contacto_exitoso::INT), 0.5) AS tasa_contacto_cliente
    FROM gestiones g WHERE g.cliente_id = w.cliente_id AND fecha_gestion <= w.fecha_corte
) reach,
LATERAL (
    SELECT count(*)::INT AS promesas_total,
        count(*) FILTER (expired AND NOT se_cumplio)::INT AS num_promesas_rotas,
        coalesce(avg(se_cumplio::INT) FILTER (expired), 1) AS tasa_cumpl_promesas,
        if(bool_or(is_own AND estado_promesa = 'activa' AND NOT se_cumplio AND NOT expired), 1, 0)
            AS tiene_promesa_activa
    FROM (SELECT *, fecha_compromiso <= w.fecha_corte AS expired, p.factura_id = w.factura_id AS is_own
          FROM promesas_pago p WHERE p.cliente_id = w.cliente_id AND fecha_promesa <= w.fecha_corte)
) promises
