-- One row per labelled row and numeric predictor.
SELECT conjunto, variable, x
FROM (SELECT conjunto, COLUMNS(* EXCLUDE (conjunto, factura_id, cliente_id, fecha_corte, target_mora, num_corte,
                                          dias_desde_emision, ultimo_resultado_enc))::DOUBLE
      FROM ${labelled_rows})
UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (conjunto))))
