WITH extent AS (
    SELECT min(monto) - if(min(monto) = max(monto), 0.5, 0) AS low,
           max(monto) + if(min(monto) = max(monto), 0.5, 0) AS high
    FROM features_ml HAVING count(monto) > 0
), bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * ((high - low) / 40) AS desde,
        if(bin = 40, high, low + bin * ((high - low) / 40)) AS hasta
    FROM (SELECT *, unnest(range(1, 41)) AS bin FROM extent)
)
SELECT *, (SELECT count(*) FROM features_ml WHERE monto >= desde AND (monto < hasta OR bin = 40)) AS n FROM bins
