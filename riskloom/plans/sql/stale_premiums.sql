SELECT contrat_id, client_id, prediction_id,
    CASE
        WHEN prediction_id IS NULL THEN 'jamais_evalue'
        WHEN p.age IS NULL THEN 'illisible'
        ELSE concat_ws(
            ',',
            if(p.age = a.age, NULL, 'age'),
            if(p.sexe = if(a.sexe = 'homme', 0, 1), NULL, 'sexe'),
            if(p.imc = a.imc::DOUBLE, NULL, 'imc'),
            if(p.enfants = a.enfants, NULL, 'enfants'),
            if(p.fumeur = a.fumeur::INT, NULL, 'fumeur'),
            if(p.region = a.region, NULL, 'region')
        )
    END AS motif
FROM contrats
JOIN ${active_clients} a USING (client_id)
LEFT JOIN ${latest_predictions} p USING (client_id)
WHERE statut = 'actif' AND motif != ''
