-- Contacts with the code of their result, and whether that result means that nobody was reached.
SELECT *,
    list_position(['pagado', 'confirma_pago', 'promesa_de_pago', 'en_proceso_interno', 'disputa_monto',
                   'cliente_ausente', 'no_contesta', 'numero_invalido', 'rechazo_pago'], resultado) - 1 AS code,
    resultado IN ('cliente_ausente', 'no_contesta', 'numero_invalido') AS silent,
    row_number() OVER (PARTITION BY factura_id ORDER BY fecha_gestion, gestion_id) AS place
FROM gestiones
