SELECT reponse_id, upper(nom_region[1]) || nom_region[2:] AS region,
    upper(saison[1]) || saison[2:] AS saison, round(temperature_moy, 1) AS temperature_moy,
    round(humidite_moy, 1) AS humidite_moy, round(precipitations, 1) AS precipitations,
    date_collecte::DATE AS jour_collecte
FROM ${readings}
