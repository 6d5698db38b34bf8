SELECT modelo_version, clase, count(*) FILTER (actual_class = clase) AS support,
    count(*) FILTER (actual_class = clase AND predicted_class = 'on_time') AS pred_on_time,
    count(*) FILTER (actual_class = clase AND predicted_class = '+30') AS pred_30,
    count(*) FILTER (actual_class = clase AND predicted_class = '+60') AS pred_60,
    count(*) FILTER (actual_class = clase AND predicted_class = '+90') AS pred_90,
    coalesce(avg((actual_class = clase)::INT) FILTER (predicted_class = clase), 0) AS "precision",
    coalesce(avg((predicted_class = clase)::INT) FILTER (actual_class = clase), 0) AS recall,
    if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM (SELECT *, unnest(['on_time', '+30', '+60', '+90']) AS clase FROM ${judged_predictions})
GROUP BY modelo_version, clase
