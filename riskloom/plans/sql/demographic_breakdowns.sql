WITH usable AS (SELECT *, if(sex = 1, 'femme', 'homme') AS label FROM ${usable_costs})
SELECT 'fumeurs_region' AS "analyse", region AS groupe, 'tous' AS sexe, count(*) AS nb,
    avg(smoker) AS moyenne
FROM usable GROUP BY ALL
UNION ALL
SELECT 'fumeurs_age_sexe',
    CASE
        WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
        WHEN age <= 55 THEN '46-55' ELSE '56-65'
    END,
    label, count(*), avg(smoker)
FROM usable WHERE age BETWEEN 1 AND 65 GROUP BY ALL
UNION ALL
SELECT 'enfants_age_sexe', age::VARCHAR, label, count(*), avg(children) FROM usable GROUP BY ALL
