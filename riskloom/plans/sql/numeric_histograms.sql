WITH cells AS (
    SELECT unnest(['age', 'bmi', 'children', 'charges']) AS colonne,
        (unnest([age, bmi, children, charges]::DECIMAL(20, 3)[]) * 1000)::BIGINT AS x
    FROM frais_medicaux
), ranges AS (
    SELECT colonne, min(x) AS low, max(x) - min(x) AS span
    FROM cells WHERE x IS NOT NULL GROUP BY colonne
), bins AS (
    SELECT *, unnest(range(if(span = 0, 1, 20))) AS classe FROM ranges
), placed AS (
    SELECT colonne, x, if(span = 0, 0, least(20 * (x - low) // span, 19)) AS classe
    FROM cells JOIN ranges USING (colonne) WHERE x IS NOT NULL
)
SELECT colonne, classe, (low + span * classe / 20) / 1000 AS borne_min,
    (low + span * (classe + 1) / 20) / 1000 AS borne_max, count(x) AS nb
FROM bins LEFT JOIN placed USING (colonne, classe)
GROUP BY ALL
