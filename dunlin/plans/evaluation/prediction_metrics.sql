WITH views AS (
    SELECT *, rank() OVER (PARTITION BY modelo_version, clase ORDER BY p)
        + (count(*) OVER (PARTITION BY modelo_version, clase, p) - 1) / 2 AS mean_rank
    FROM (SELECT *, unnest(['on_time', '+30', '+60', '+90']) AS clase,
              unnest([prob_pago_plazo, prob_atraso_leve, prob_atraso_alto, prob_atraso_critico]) AS p
          FROM ${judged_predictions})
), ranked AS (
    SELECT modelo_version, clase, bool_or(clase IN (actual_class, predicted_class)) AS occurs,
        count(*) FILTER (actual_class = clase) AS positives,
        (avg(mean_rank) FILTER (actual_class = clase) - (positives + 1) / 2) / (count(*) - positives) AS auc
    FROM views GROUP BY modelo_version, clase
)
SELECT modelo_version, sum(support)::BIGINT AS n, sum(recall * support) / n AS accuracy,
    avg(recall) FILTER (support > 0) AS balanced_accuracy, avg("precision") FILTER (occurs) AS precision_macro,
    avg(recall) FILTER (occurs) AS recall_macro, avg(f1) FILTER (occurs) AS f1_macro,
    if(min(support) > 0, sum(auc * support) / n, NULL) AS auc_weighted
FROM ${class_report} JOIN ranked USING (modelo_version, clase)
GROUP BY modelo_version
