-- One row per client and unscaled feature.
FROM (SELECT * EXCLUDE (sector_dominante_modal) FROM ${client_feature_base})
UNPIVOT (raw FOR feature IN (COLUMNS(* EXCLUDE (cliente_id))))
