SELECT region, count(*) AS nb, round(avg(cout_predit), 2) AS cout_moy,
    round(avg(imc), 2) AS imc_moy,
    round(10000 * sum(fumeur::INT) / count(fumeur)) / 100 AS taux_fumeurs,
    temperature_moy, humidite_moy, precipitations, saison, health.* EXCLUDE (nom_region)
FROM profils
JOIN ${latest_weather} weather ON weather.nom_region = region
JOIN (
    SELECT nom_region, COLUMNS(* EXCLUDE (nom_region))::VARCHAR::DECIMAL(18, 2)::DOUBLE
    FROM stats_externes
) health ON health.nom_region = region
GROUP BY ALL
