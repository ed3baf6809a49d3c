SELECT row_number() OVER (ORDER BY prime_mensuelle DESC, contrat_id) AS rang, client_id, age, sexe,
    nom_region, contrat_id, type_couverture, prime_mensuelle, date_debut
FROM contrats JOIN ${active_clients} USING (client_id)
WHERE statut = 'actif' AND nom_region IS NOT NULL
QUALIFY rang <= 15
