SELECT filtro, valor, count(*) AS n_facturas, sum(monto) AS monto
FROM ${filtered_queue}
UNPIVOT (valor FOR filtro IN (COLUMNS(* EXCLUDE (factura_id, cliente_id, monto, estado, riesgo))))
GROUP BY filtro, valor
