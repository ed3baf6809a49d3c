SELECT DISTINCT ON (region_id) region_id, nom_region, reponse_id, temperature_moy, humidite_moy,
    precipitations, saison, date_collecte
FROM ${readings}
ORDER BY date_collecte DESC, reponse_id DESC
