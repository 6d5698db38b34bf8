WITH cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS line,
              COLUMNS(* EXCLUDE (factura_id, cliente_id, fecha_corte, target_mora))::DOUBLE,
              (list_position(['on_time', '+30', '+60', '+90'], target_mora) - 1)::DOUBLE AS target_ord
          FROM features_ml)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (line))))
)
SELECT a.variable AS var1, b.variable AS var2, count(a.x + b.x) AS n,
    if(min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x),
       corr(a.x, b.x), NULL) AS corr
FROM cells a JOIN cells b ON a.line = b.line AND a.variable < b.variable
GROUP BY var1, var2
