WITH contacts AS (
    SELECT 'gestiones' AS tabla, gestion_id AS registro_id,
        f.factura_id IS NOT NULL
            AND dias_mora_en_gestion != greatest(0, fecha_gestion - fecha_vencimiento) AS days_late,
        (resultado = 'numero_invalido' AND canal IN ('visita', 'carta_notarial', 'email'))
            OR (resultado = 'cliente_ausente' AND canal IN ('whatsapp', 'email')) AS channel_result,
        motivo_no_pago IS NOT NULL AND (NOT contacto_exitoso OR resultado IN ('pagado', 'confirma_pago')
            OR fecha_gestion <= fecha_vencimiento) AS reason
    FROM gestiones LEFT JOIN facturas f USING (factura_id)
), promises AS (
    SELECT 'promesas_pago' AS tabla, promesa_id AS registro_id,
        g.gestion_id IS NULL OR resultado != 'promesa_de_pago' AS origin,
        fecha_promesa != fecha_gestion AS promise_date,
        fecha_compromiso <= fecha_promesa AS commitment,
        f.factura_id IS NOT NULL AND se_cumplio != coalesce(fecha_pago_real <= fecha_compromiso, false) AS kept_flag
    FROM promesas_pago p LEFT JOIN gestiones g USING (gestion_id) LEFT JOIN facturas f ON f.factura_id = p.factura_id
)
SELECT tabla, registro_id, regla
FROM (FROM contacts UNION ALL BY NAME FROM promises)
UNPIVOT (broken FOR regla IN (COLUMNS(* EXCLUDE (tabla, registro_id))))
WHERE broken
