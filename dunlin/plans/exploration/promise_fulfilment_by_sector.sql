SELECT sector, count(*) AS n_promesas, count(DISTINCT cliente_id) AS n_clientes,
    count(*) FILTER (se_cumplio) AS n_cumplidas, n_cumplidas / n_promesas AS tasa
FROM promesas_pago JOIN clientes USING (cliente_id)
GROUP BY sector
