SELECT row_number() OVER (ORDER BY date_collecte DESC, reponse_id DESC) AS rang,
    * EXCLUDE (collecte_id, nom_region)
FROM ${readings}
WHERE nom_region = 'southeast' AND saison = 'hiver'
QUALIFY rang <= 100
