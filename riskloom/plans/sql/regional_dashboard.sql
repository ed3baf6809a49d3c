SELECT nom_region, count(a.client_id) AS nb_clients,
    round(10 * sum(age) / nb_clients) / 10 AS age_moyen,
    round(100 * sum(imc) / nb_clients) / 100 AS imc_moyen,
    round(1000 * sum(fumeur::INT) / nb_clients) / 10 AS pct_fumeurs,
    round(100 * sum(enfants) / nb_clients) / 100 AS enfants_moyen,
    count(prediction_id) AS nb_predictions
FROM regions
LEFT JOIN (FROM assures WHERE date_suppression IS NULL) a USING (region_id)
LEFT JOIN predictions USING (client_id)
GROUP BY nom_region
