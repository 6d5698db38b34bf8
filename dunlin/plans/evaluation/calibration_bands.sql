SELECT modelo_version, least(floor(10 * any_late_probability), 9)::INT AS banda, count(*) AS n,
    avg(any_late_probability) AS prob_media, count(*) FILTER (actual_class != 'on_time') AS n_atrasadas,
    n_atrasadas / n AS tasa_real
FROM ${judged_predictions}
GROUP BY modelo_version, banda
