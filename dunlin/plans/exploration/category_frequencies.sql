SELECT variable, coalesce(x, '(null)') AS valor, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY variable) AS pct
FROM (SELECT 'clientes.sector' AS variable, sector AS x FROM clientes
      UNION ALL SELECT 'gestiones.canal', canal FROM gestiones
      UNION ALL SELECT 'gestiones.resultado', resultado FROM gestiones
      UNION ALL SELECT 'facturas.target_mora', target_mora FROM facturas
      UNION ALL SELECT 'features_ml.target_mora', target_mora FROM features_ml)
GROUP BY variable, valor
