WITH cells AS (
    SELECT dossier_id, unnest(['age', 'sex', 'bmi', 'children', 'smoker', 'charges']) AS variable,
        unnest([
            age::DOUBLE,
            CASE WHEN sex IN ('female', 'femme') THEN 1 WHEN sex IN ('male', 'homme') THEN 0 END,
            bmi,
            children,
            CASE WHEN smoker IN ('yes', 'oui') THEN 1 WHEN smoker IN ('no', 'non') THEN 0 END,
            charges
        ]) AS v
    FROM (FROM frais_medicaux UNION ALL BY NAME SELECT NULL AS dossier_id)
)
SELECT x.variable AS variable_x, y.variable AS variable_y, count(x.v + y.v) AS nb,
    nullif(corr(x.v, y.v), 'nan'::DOUBLE) AS correlation
FROM cells x JOIN cells y ON x.dossier_id IS NOT DISTINCT FROM y.dossier_id
GROUP BY ALL
