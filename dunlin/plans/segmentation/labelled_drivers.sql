-- The drivers of each stored group under the labels that collectors see.
SELECT *, replace(replace(replace(replace(feature, '_mean', '_prom.'), '_max', '_max.'), '_sum', '_total'), '_', ' ')
    AS label
FROM ${cluster_drivers}
