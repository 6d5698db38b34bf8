WITH records AS (
    FROM (SELECT 'garantia' AS cruce, tiene_garantia::INT::VARCHAR AS fila, target_mora AS columna
          FROM facturas JOIN clientes USING (cliente_id)
          UNION ALL SELECT 'condicion', condicion_dias::VARCHAR, target_mora FROM facturas
          UNION ALL SELECT 'contacto', contacto_exitoso::INT::VARCHAR, resultado FROM gestiones
          UNION ALL SELECT 'corte', num_corte::VARCHAR, target_mora FROM features_ml)
    WHERE fila IS NOT NULL AND columna IS NOT NULL
)
SELECT cruce, fila, headings.columna, count(*) FILTER (records.columna = headings.columna) AS n,
    n / count(*) AS proporcion
FROM records JOIN (SELECT DISTINCT cruce, columna FROM records) headings USING (cruce)
GROUP BY cruce, fila, headings.columna
