SELECT unidad, target_mora, count(*) AS n, n / sum(n) OVER (PARTITION BY unidad) AS proporcion,
    sum(if(target_mora IN ('+60', '+90'), n, 0)) OVER (PARTITION BY unidad) / sum(n) OVER (PARTITION BY unidad)
        AS proporcion_severa
FROM (SELECT 'factura' AS unidad, target_mora FROM facturas UNION ALL SELECT 'corte', target_mora FROM features_ml)
WHERE target_mora IS NOT NULL
GROUP BY unidad, target_mora
