WITH cells AS (
    SELECT unnest(['age', 'sex', 'bmi', 'children', 'smoker', 'region', 'charges']) AS colonne,
        unnest([age::VARCHAR, sex, bmi::VARCHAR, children::VARCHAR, smoker, region,
        charges::VARCHAR])
            AS written,
        unnest([age::DOUBLE, NULL, bmi::DOUBLE, children::DOUBLE, NULL, NULL, charges::DOUBLE]) AS x
    FROM frais_medicaux
)
SELECT colonne, count(written) AS nb, count(cells.colonne) - count(written) AS nb_nuls,
    count(DISTINCT written) AS nb_distincts, avg(x) AS moyenne, stddev_samp(x) AS ecart_type,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS mediane,
    quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM unnest(['age', 'sex', 'bmi', 'children', 'smoker', 'region', 'charges']) AS described(colonne)
LEFT JOIN cells USING (colonne)
GROUP BY colonne
