SELECT client_id, age, sexe, imc, rank() OVER (ORDER BY imc DESC) AS rang, nom_region
FROM ${active_clients}
QUALIFY rang <= 5 AND nom_region IS NOT NULL
