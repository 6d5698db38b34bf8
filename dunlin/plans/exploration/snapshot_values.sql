-- One row per snapshot and numeric column.
SELECT variable, x
FROM (SELECT COLUMNS(* EXCLUDE (factura_id, cliente_id, fecha_corte, target_mora))::DOUBLE FROM features_ml)
UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
