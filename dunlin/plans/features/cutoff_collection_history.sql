WITH wanted AS ${invoices_with_live_features}
SELECT * EXCLUDE (fecha_corte) FROM ${live_collection_history}
