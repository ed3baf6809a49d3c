WITH answers AS (
    SELECT DISTINCT collecte_id, reponse_id, date_collecte, CASE
        WHEN reponse_id IN (SELECT reponse_id FROM ${readings}) THEN 'reading'
        WHEN statut_http IS DISTINCT FROM 200 THEN 'http'
        WHEN nom_region NOT IN (SELECT nom_region FROM regions) THEN 'region'
        ELSE 'data'
    END AS outcome
    FROM meteo_brute
)
SELECT collecte_id, min(date_collecte) AS debut, count(*) AS nb_reponses,
    count(*) FILTER (outcome = 'reading') AS nb_chargees,
    count(*) FILTER (outcome = 'http') AS nb_erreurs_http,
    count(*) FILTER (outcome = 'region') AS nb_regions_inconnues,
    count(*) FILTER (outcome = 'data') AS nb_donnees_invalides,
    nb_chargees = 0 AS echec
FROM answers GROUP BY collecte_id
