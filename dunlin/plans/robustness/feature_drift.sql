WITH cells AS (
    SELECT variable, x, conjunto = 'train' AS train FROM ${labelled_values} WHERE x IS NOT NULL
), sides AS (
    SELECT variable, count(*) FILTER (train) AS n_train, count(*) FILTER (NOT train) AS n_test,
        avg(x) FILTER (train) AS media_train, avg(x) FILTER (NOT train) AS media_test,
        count(DISTINCT x) FILTER (NOT train) > 1 AS test_varies, list(x ORDER BY x) FILTER (train) AS sorted
    FROM cells GROUP BY variable HAVING n_train > 1 AND n_test > 1
), deciles AS (
    SELECT variable, sorted[tenths // 10 + 1] AS below, sorted[(tenths + 9) // 10 + 1] AS above,
        below + (above - below) * (mod(tenths, 10) / 10) AS edge
    FROM (SELECT variable, sorted, unnest(range(11)) * (n_train - 1) AS tenths FROM sides)
), bins AS (
    SELECT variable, greatest(count(*) FILTER (train) / n_train, 1e-6) AS r,
        greatest(count(*) FILTER (NOT train) / n_test, 1e-6) AS e
    FROM cells JOIN (SELECT variable, n_train, n_test FROM sides) USING (variable)
    JOIN (SELECT variable, list_sort(list(DISTINCT edge))[2:-2] AS inner_edges
          FROM deciles GROUP BY ALL) USING (variable)
    GROUP BY variable, n_train, n_test, len([edge FOR edge IN inner_edges IF edge <= x])
), gaps AS (
    SELECT variable, abs(sum(train::INT) OVER upto / n_train - sum((NOT train)::INT) OVER upto / n_test) AS gap
    FROM cells JOIN (SELECT variable, n_train, n_test FROM sides) USING (variable)
    WINDOW upto AS (PARTITION BY variable ORDER BY x)
), compared AS (
    SELECT *, ks_statistic * sqrt(n_train * n_test / (n_train + n_test)) AS z
    FROM sides
    JOIN (SELECT variable, sum((e - r) * ln(e / r)) AS raw_psi FROM bins GROUP BY ALL) USING (variable)
    JOIN (SELECT variable, max(gap) AS ks_statistic FROM gaps GROUP BY ALL) USING (variable)
)
SELECT variable, if(test_varies, raw_psi, 0) AS psi, ks_statistic,
    if(z = 0, 1, 1 - sqrt(2 * pi()) / z * list_sum([exp(-pow((2 * k - 1) * pi() / z, 2) / 8) FOR k IN range(1, 500)]))
        AS ks_pvalue,
    media_train, media_test
FROM compared
