SELECT cliente_id, nombre, sector, cluster, rating_estrellas,
    row_number() OVER (ORDER BY nombre, cliente_id) AS posicion,
    (posicion + 49) // 50 AS pagina, (count(*) OVER () + 49) // 50 AS total_paginas
FROM clientes LEFT JOIN segmentos_cliente USING (cliente_id)
WHERE contains(lower(nombre), 'logística')
