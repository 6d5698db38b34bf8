SELECT cliente_id, dias, fecha_gestion - back::INT AS desde, count(*) AS n_gestiones,
    count(*) FILTER (contacto_exitoso) AS n_exitosas, count(*) FILTER (resultado = 'promesa_de_pago') AS n_promesas,
    n_exitosas / n_gestiones AS tasa_contacto
FROM (SELECT *, unnest(range(dias)) AS back FROM (SELECT *, unnest([1, 7]) AS dias FROM gestiones))
GROUP BY cliente_id, dias, desde
