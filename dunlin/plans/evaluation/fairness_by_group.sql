WITH described AS (
    SELECT actual_class, predicted_class,
        if(sector IN ('retail', 'manufactura', 'servicios', 'construccion', 'agro', 'tecnologia', 'salud',
                      'transporte'), sector, NULL) AS sector,
        if(tiene_garantia, '1', '0') AS tiene_garantia,
        if((SELECT arg_max(resultado, (fecha_gestion, gestion_id)) FROM gestiones g
            WHERE g.factura_id = j.factura_id AND contacto_exitoso AND fecha_gestion <= fecha_corte) = 'disputa_monto',
           '1', '0') AS tiene_disputa_activa
    FROM ${judged_predictions} j JOIN clientes USING (cliente_id)
), classes AS (
    SELECT atributo, grupo, clase, count(*) FILTER (actual_class = clase) AS support,
        count(*) FILTER (predicted_class = clase) AS predicted,
        count(*) FILTER (actual_class = clase AND predicted_class = clase) AS hits,
        if(support = 0, 0, hits / support) AS recall
    FROM (SELECT *, unnest(['on_time', '+30', '+60', '+90']) AS clase
          FROM described UNPIVOT (grupo FOR atributo IN (sector, tiene_garantia, tiene_disputa_activa)))
    GROUP BY atributo, grupo, clase
)
SELECT atributo, grupo, sum(support)::BIGINT AS n, sum(hits) / n AS accuracy,
    avg(recall) FILTER (support > 0) AS balanced_accuracy,
    avg(2 * hits / (support + predicted)) FILTER (support + predicted > 0) AS f1_macro,
    min(recall) AS worst_class_recall, first(clase ORDER BY recall, clase) AS worst_recall_class,
    sum(support) FILTER (clase IN ('+60', '+90')) / n AS actual_high_risk_rate,
    sum(predicted) FILTER (clase IN ('+60', '+90')) / n AS predicted_high_risk_rate
FROM classes GROUP BY atributo, grupo HAVING n >= 30
