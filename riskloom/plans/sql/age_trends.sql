WITH points(tendance, groupe, age, y) AS (
    SELECT 'charges_par_region', region, age, charges::DOUBLE FROM ${usable_costs}
    UNION ALL
    SELECT 'imc_par_sexe', if(sex = 1, 'femme', 'homme'), age, bmi::DOUBLE FROM ${usable_costs}
)
SELECT tendance, groupe, count(*) AS nb,
    CASE WHEN count(DISTINCT age) > 1 THEN regr_slope(y, age) END AS pente,
    CASE WHEN count(DISTINCT age) > 1 THEN regr_intercept(y, age) END AS ordonnee
FROM points GROUP BY tendance, groupe
