SELECT solicitud_id, tipo, enviada_at, dia, bien_formada FROM ${checked_requests}
