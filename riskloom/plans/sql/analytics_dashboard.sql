WITH regional AS (
    SELECT region,
        CASE lower(regexp_replace(region, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            WHEN 'northeast' THEN 'Nord-Est' WHEN 'northwest' THEN 'Nord-Ouest'
            WHEN 'southeast' THEN 'Sud-Est' WHEN 'southwest' THEN 'Sud-Ouest' ELSE region
        END AS label,
        round(avg(cout_predit), 2) AS cost, round(avg(imc), 2) AS bmi,
        count(*) FILTER (fumeur) AS smokers
    FROM profils WHERE region IS NOT NULL GROUP BY region
)
SELECT 'par_region' AS graphique, row_number() OVER (ORDER BY cost DESC, region) AS rang,
    label AS x, cost AS y
FROM regional
UNION ALL
SELECT 'imc_region', row_number() OVER (ORDER BY bmi DESC, region), label, bmi FROM regional
UNION ALL
SELECT 'fumeurs_region', row_number() OVER (ORDER BY smokers DESC, region), label, smokers
FROM regional WHERE smokers > 0
UNION ALL
SELECT 'par_fumeur', row_number() OVER (ORDER BY fumeur), if(fumeur, 'Fumeur', 'Non-fumeur'),
    cout_moy
FROM ${cost_by_smoker} WHERE fumeur IS NOT NULL
UNION ALL
SELECT 'par_age', row_number() OVER (ORDER BY age), age::VARCHAR, cout_moy FROM ${cost_by_age}
UNION ALL
SELECT 'distribution', row_number() OVER (ORDER BY bin_min), (bin_min // 1000) || 'k$', nb
FROM ${cost_histogram}
