SELECT client_id, age, sexe, nom_region
FROM ${active_clients} ANTI JOIN predictions USING (client_id)
WHERE nom_region IS NOT NULL
