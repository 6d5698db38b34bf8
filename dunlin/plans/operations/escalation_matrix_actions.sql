WITH facts AS (
    SELECT f.*, predicted_class, score, dias_mora_observable AS late, dias_hasta_vence AS due_in,
        any_late_probability AS any_late, high_risk_probability AS high_risk, coalesce(rating_estrellas, 3) AS stars,
        estado_factura IN ('anulada', 'castigada') AS withdrawn, fecha_pago_real <= DATE '2023-01-30' AS paid,
        f.monto >= 20000 OR ratio_monto >= 1.5 AS high_amount,
        factura_id IN (SELECT factura_id FROM ${promises_at_cutoff} p WHERE p.vencida) AS promesa_vencida,
        EXISTS (
            FROM promesas_pago p
            WHERE p.factura_id = i.factura_id AND p.cliente_id = i.cliente_id AND estado_promesa = 'activa'
              AND NOT se_cumplio AND fecha_promesa <= DATE '2023-01-30'
              AND fecha_compromiso - DATE '2023-01-30' IN (1, 2)
        ) AS promise_is_near
    FROM ${cutoff_feature_rows} f JOIN facturas i USING (factura_id) JOIN ${scores_at_cut} USING (factura_id)
    LEFT JOIN segmentos_cliente USING (cliente_id)
), tried AS (
    SELECT factura_id, promesa_vencida, unnest([
        (100, 'SIN_ACCION', paid AND NOT withdrawn),
        (99, 'SIN_ACCION', withdrawn),
        (95, 'REVISAR_DISPUTA', tiene_disputa_activa = 1),
        (92, 'ESCALAMIENTO_LEGAL', promesa_vencida AND stars <= 2),
        (90, 'ESCALAR_PROMESA_VENCIDA', promesa_vencida),
        (88, 'ESCALAMIENTO_LEGAL', late >= 60 AND high_risk >= 0.7 AND stars <= 2),
        (86, 'FORMALIZAR_GARANTIA', late >= 60 AND tiene_garantia = 1),
        (84, 'CARTA_FORMAL', late >= 60),
        (82, 'VISITA_CLIENTE', late >= 31 AND high_risk >= 0.6),
        (80, 'VISITA_CLIENTE', late >= 31 AND num_no_contesta_cons >= 2),
        (78, 'LLAMADA_URGENTE', late >= 31),
        (76, 'LLAMADA_URGENTE', late >= 15 AND stars <= 2),
        (74, 'SOLICITAR_PROMESA', late >= 15 AND high_risk >= 0.5),
        (72, 'LLAMADA_SEGUIMIENTO', late >= 8 AND sin_gestion_previa = 1),
        (70, 'LLAMADA_SEGUIMIENTO', late >= 8),
        (68, 'LLAMADA_SEGUIMIENTO', late >= 1 AND any_late >= 0.7),
        (66, 'RECORDATORIO_PREVENTIVO', late >= 1),
        (64, 'SEGUIMIENTO_PROMESA', promise_is_near),
        (62, 'SEGUIMIENTO_PROMESA', tiene_promesa_activa = 1),
        (60, 'CONFIRMAR_FECHA_PAGO', due_in <= 3 AND any_late >= 0.6),
        (58, 'RECORDATORIO_PREVENTIVO', due_in <= 7 AND any_late >= 0.5 AND stars <= 3),
        (56, 'RECORDATORIO_PREVENTIVO', due_in <= 7 AND predicted_class != 'on_time'),
        (54, 'CONFIRMAR_FECHA_PAGO', due_in <= 7 AND high_amount),
        (52, 'LLAMADA_SEGUIMIENTO', due_in <= 14 AND high_risk >= 0.5),
        (50, 'RECORDATORIO_PREVENTIVO', due_in <= 14 AND any_late >= 0.6),
        (48, 'CONFIRMAR_FECHA_PAGO', cliente_nuevo = 1 AND any_late >= 0.5),
        (46, 'RECORDATORIO_PREVENTIVO', sin_gestion_previa = 1 AND score >= 60),
        (44, 'REVISAR_DATOS_CONTACTO', num_no_contesta_cons >= 3),
        (42, 'REVISAR_DATOS_CONTACTO', tasa_contacto_cliente < 0.3 AND num_gestiones_factura >= 2),
        (40, 'LLAMADA_URGENTE', num_promesas_rotas >= 2 AND any_late >= 0.5),
        (38, 'SOLICITAR_PROMESA', late >= 1 AND tasa_cumpl_promesas < 0.4 AND tiene_promesa_activa = 0),
        (36, 'REVISION_MANUAL_ALTO_MONTO', score >= 70 AND high_amount),
        (34, 'LLAMADA_URGENTE', score >= 80),
        (32, 'LLAMADA_SEGUIMIENTO', score >= 60),
        (30, 'RECORDATORIO_PREVENTIVO', score >= 40),
        (20, 'RECORDATORIO_SUAVE', due_in > 14 AND any_late < 0.4),
        (10, 'SIN_ACCION', true)
    ]) AS rule
    FROM facts
), decided AS (
    SELECT factura_id, promesa_vencida, max(rule[1]) AS prioridad, arg_max(rule[2], rule[1]) AS accion_codigo,
        count(*) AS n_coincidencias
    FROM tried WHERE rule[3] GROUP BY factura_id, promesa_vencida
)
SELECT * FROM decided JOIN (VALUES
    ('SIN_ACCION', 'Sistema', 0), ('RECORDATORIO_SUAVE', 'WhatsApp o email', 1),
    ('RECORDATORIO_PREVENTIVO', 'WhatsApp', 2), ('CONFIRMAR_FECHA_PAGO', 'WhatsApp o llamada', 2),
    ('LLAMADA_SEGUIMIENTO', 'Llamada', 3), ('LLAMADA_URGENTE', 'Llamada', 4),
    ('SOLICITAR_PROMESA', 'Llamada o WhatsApp', 4), ('SEGUIMIENTO_PROMESA', 'WhatsApp o llamada', 3),
    ('ESCALAR_PROMESA_VENCIDA', 'Llamada', 5), ('REVISAR_DISPUTA', 'Interno', 5), ('VISITA_CLIENTE', 'Visita', 6),
    ('CARTA_FORMAL', 'Carta o email formal', 7), ('FORMALIZAR_GARANTIA', 'Interno/legal', 8),
    ('ESCALAMIENTO_LEGAL', 'Legal', 9), ('REVISAR_DATOS_CONTACTO', 'Interno', 4),
    ('REVISION_MANUAL_ALTO_MONTO', 'Interno', 6)
) AS actions(accion_codigo, canal_recomendado, severidad) USING (accion_codigo)
