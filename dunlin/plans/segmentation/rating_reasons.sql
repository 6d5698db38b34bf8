WITH weights(place, feature, weight) AS (VALUES
    (1, 'mora_promedio_hist_mean', 1.4), (2, 'mora_ultimo_tramo_mean', 1.4), (3, 'dias_mora_observable_mean', 1.3),
    (4, 'moras_consecutivas_mean', 1.3), (5, 'ratio_promesas_rotas_mean', 1.2), (6, 'friccion_contacto_mean', 1.1),
    (7, 'num_no_contesta_cons_mean', 0.9), (8, 'tiene_disputa_activa_mean', 0.8),
    (9, 'esta_vencida_al_corte_mean', 0.8), (10, 'tasa_cumplimiento_mean', 1.4),
    (11, 'tasa_contacto_cliente_mean', 1.0), (12, 'tasa_cumpl_promesas_mean', 1.2),
    (13, 'dias_hasta_vence_pos_mean', 0.6)
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY feature ORDER BY round(raw, 9))
        + (count(*) OVER (PARTITION BY feature, round(raw, 9)) - 1) / 2) / count(*) OVER (PARTITION BY feature) AS share
    FROM ${client_values} JOIN weights USING (feature)
)
SELECT cliente_id, feature, raw AS valor, if(place <= 9, share, 1 - share) AS componente,
    100 * componente * weight / 14.4 AS puntos,
    row_number() OVER (PARTITION BY cliente_id ORDER BY round(puntos, 9) DESC, place)::INT AS rango
FROM ranked
