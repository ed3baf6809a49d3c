SELECT nom_region, count(*) FILTER (fumeur) AS nb_fumeurs,
    count(*) FILTER (NOT fumeur) AS nb_non_fumeurs, count(*) AS total,
    round(1000 * nb_fumeurs / total) / 10 AS pct_fumeurs, nb_fumeurs > 60 AS seuil_depasse
FROM ${active_clients} WHERE nom_region IS NOT NULL GROUP BY nom_region
