SELECT factura_id, cliente_id, num_corte, fecha_corte, sin_gestion_previa, dias_desde_ultima_gestion,
    ultimo_resultado_enc, dias_transcurridos_corte, esta_vencida_al_corte, dias_mora_observable, dias_hasta_vence_pos,
    cliente_nuevo, intensidad_gestion, friccion_contacto, ratio_promesas_rotas, target_mora
FROM ${prepared_snapshots}
