SELECT cliente_id, sum(puntos) AS riesgo_0_100,
    (6 - greatest(ceil(round(riesgo_0_100, 2) / 20), 1))::INT AS rating_estrellas,
    rating_estrellas || if(rating_estrellas = 1, ' estrella', ' estrellas') AS rating_label
FROM ${rating_reasons}
GROUP BY cliente_id
