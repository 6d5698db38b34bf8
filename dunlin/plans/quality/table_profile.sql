WITH cells AS (
    SELECT 'clientes' AS tabla, * FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes)
        UNPIVOT INCLUDE NULLS (x FOR columna IN (COLUMNS(*)))
    UNION ALL SELECT 'facturas', * FROM (SELECT COLUMNS(*)::VARCHAR FROM facturas)
        UNPIVOT INCLUDE NULLS (x FOR columna IN (COLUMNS(*)))
    UNION ALL SELECT 'gestiones', * FROM (SELECT COLUMNS(*)::VARCHAR FROM gestiones)
        UNPIVOT INCLUDE NULLS (x FOR columna IN (COLUMNS(*)))
    UNION ALL SELECT 'promesas_pago', * FROM (SELECT COLUMNS(*)::VARCHAR FROM promesas_pago)
        UNPIVOT INCLUDE NULLS (x FOR columna IN (COLUMNS(*)))
    UNION ALL SELECT 'features_ml', * FROM (SELECT COLUMNS(*)::VARCHAR FROM features_ml)
        UNPIVOT INCLUDE NULLS (x FOR columna IN (COLUMNS(*)))
)
SELECT tabla, columna,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                   ELSE lower(split_part(data_type, ' ', 1)) END AS tipo,
    count(*) AS filas, count(*) - count(x) AS nulos, 100 * (count(*) - count(x)) / count(*) AS pct_nulos,
    count(DISTINCT x) AS unicos
FROM cells JOIN information_schema.columns ON table_name = tabla AND column_name = columna
GROUP BY ALL
