SELECT 'assures' AS nom_table, client_id AS cle, 'age' AS colonne, age::VARCHAR AS valeur
FROM assures WHERE age < 18 OR age > 120
UNION ALL SELECT 'assures', client_id, 'sexe', sexe
FROM assures WHERE sexe NOT IN ('homme', 'femme')
UNION ALL SELECT 'assures', client_id, 'imc', imc::VARCHAR FROM assures WHERE imc < 10 OR imc > 80
UNION ALL SELECT 'assures', client_id, 'enfants', enfants::VARCHAR FROM assures WHERE enfants < 0
UNION ALL SELECT 'predictions', prediction_id, 'score_risque', score_risque::VARCHAR
FROM predictions WHERE score_risque < 0 OR score_risque > 1
UNION ALL SELECT 'predictions', prediction_id, 'categorie_risque', categorie_risque
FROM predictions WHERE categorie_risque NOT IN (SELECT categorie FROM ${risk_classes})
UNION ALL SELECT 'predictions', prediction_id, 'decision', decision
FROM predictions WHERE decision NOT IN (SELECT decision FROM ${risk_classes})
UNION ALL SELECT 'contrats', contrat_id, 'statut', statut
FROM contrats WHERE statut NOT IN ('actif', 'resilie', 'expire', 'suspendu')
UNION ALL SELECT 'contrats', contrat_id, 'prime_mensuelle', prime_mensuelle::VARCHAR
FROM contrats WHERE prime_mensuelle <= 0
UNION ALL SELECT 'contrats', contrat_id, 'type_couverture', type_couverture
FROM contrats WHERE type_couverture NOT IN ('basique', 'standard', 'premium', 'famille')
UNION ALL SELECT 'contrats', contrat_id, 'date_fin', date_fin::VARCHAR
FROM contrats WHERE date_fin <= date_debut
