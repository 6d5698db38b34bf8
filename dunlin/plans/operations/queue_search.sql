SELECT factura_id, estado_corte,
    CASE nivel WHEN 'Critica' THEN 'critico' WHEN 'Alta' THEN 'alto' WHEN 'Media' THEN 'medio' WHEN 'Baja' THEN 'bajo'
        ELSE 'sin_score' END AS banda,
    score AS priority_score_0_100,
    row_number() OVER (PARTITION BY estado_corte, nivel ORDER BY score DESC, factura_id) AS posicion,
    (posicion + 14) // 15 AS pagina, (count(*) OVER (PARTITION BY estado_corte, nivel) + 14) // 15 AS total_paginas
FROM ${active_invoices} JOIN clientes USING (cliente_id) LEFT JOIN ${scores_at_cut} USING (factura_id)
WHERE contains(lower(concat_ws(' ', factura_id, cliente_id, nombre, sector)), 'logística')
