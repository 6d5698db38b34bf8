WITH contacts AS (
    SELECT factura_id, bool_or(resultado = 'disputa_monto') AS disputed,
        count(*) - coalesce(max(place) FILTER (NOT silent), 0) AS unanswered
    FROM ${coded_contacts} WHERE fecha_gestion <= DATE '2023-01-30' GROUP BY factura_id
), overdue AS (
    SELECT *, DATE '2023-01-30' - fecha_vencimiento AS late, coalesce(rating_estrellas, 3) AS stars
    FROM ${invoices_with_live_features} JOIN ${scores_at_cut} USING (factura_id)
    LEFT JOIN contacts USING (factura_id) LEFT JOIN segmentos_cliente USING (cliente_id)
    WHERE late > 0
)
SELECT factura_id,
    CASE WHEN fecha_pago_real <= fecha_corte OR estado_factura IN ('anulada', 'castigada') THEN 1
         WHEN disputed THEN 2
         WHEN late >= 60 AND high_risk_probability >= 0.7 AND stars <= 2 THEN 3
         WHEN late >= 60 AND tiene_garantia THEN 4
         WHEN late >= 60 THEN 5
         WHEN late >= 31 AND (high_risk_probability >= 0.6 OR unanswered >= 2) THEN 6
         WHEN late >= 15 AND (stars <= 2 OR high_risk_probability >= 0.5) THEN 7
         WHEN late >= 8 THEN 8
         ELSE 9 END AS regla,
    ['SIN_ACCION', 'REVISAR_DISPUTA', 'ESCALAMIENTO_LEGAL', 'FORMALIZAR_GARANTIA', 'CARTA_FORMAL', 'VISITA_CLIENTE',
     'LLAMADA_URGENTE', 'LLAMADA_SEGUIMIENTO', 'RECORDATORIO_PREVENTIVO'][regla] AS accion_codigo
FROM overdue
