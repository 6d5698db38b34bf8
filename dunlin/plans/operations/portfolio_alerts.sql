WITH contacts AS (
    FROM gestiones WHERE fecha_gestion <= DATE '2023-01-30'
), flags AS (
    SELECT factura_id, cliente_id, monto,
        factura_id IN (SELECT factura_id FROM ${promises_at_cutoff} WHERE vencida) AS promesa_vencida,
        predicted_class = '+90' AS atraso_critico,
        estado_corte = 'overdue' AND factura_id NOT IN (
            SELECT factura_id FROM contacts WHERE fecha_gestion >= DATE '2023-01-17') AS sin_gestion_reciente,
        factura_id IN (SELECT factura_id FROM contacts WHERE resultado = 'disputa_monto') AS disputa_activa,
        predicted_class IN ('+60', '+90') AND (monto >= 20000 OR ratio_monto >= 1.5) AS monto_alto_riesgo
    FROM ${active_invoices} JOIN ${cutoff_payment_history} USING (factura_id)
    LEFT JOIN ${scores_at_cut} USING (factura_id)
)
SELECT factura_id, alerta, cliente_id, monto
FROM flags UNPIVOT (holds FOR alerta IN (COLUMNS(* EXCLUDE (factura_id, cliente_id, monto))))
WHERE holds
