WITH usable AS ${usable_costs}
SELECT 'toutes' AS portee, 'age' AS variable, 'moyenne' AS mesure, avg(age) AS valeur
FROM usable HAVING count(*) > 0
UNION ALL SELECT 'toutes', 'age', 'ecart_type', stddev_samp(age) FROM usable HAVING count(*) > 0
UNION ALL
SELECT 'toutes', 'enfants', children::VARCHAR, count(*) / sum(count(*)) OVER ()
FROM usable GROUP BY children
UNION ALL
SELECT 'toutes', 'sexe', if(sex = 1, 'femme', 'homme'), count(*) / sum(count(*)) OVER ()
FROM usable GROUP BY sex
UNION ALL
SELECT 'toutes', 'region', region, count(*) / sum(count(*)) OVER () FROM usable GROUP BY region
UNION ALL SELECT region, 'imc', 'moyenne', avg(bmi) FROM usable GROUP BY region
UNION ALL SELECT region, 'imc', 'ecart_type', stddev_samp(bmi) FROM usable GROUP BY region
UNION ALL SELECT region, 'fumeur', 'part', avg(smoker) FROM usable GROUP BY region
