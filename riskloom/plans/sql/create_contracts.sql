WITH checked AS (
    SELECT DISTINCT *, CASE
        WHEN (prime_mensuelle > 0) IS NOT TRUE THEN 'prime'
        WHEN (type_couverture IN ('basique', 'standard', 'premium', 'famille')) IS NOT TRUE
            THEN 'type'
        WHEN date_debut IS NULL OR date_fin <= date_debut THEN 'dates'
        WHEN (client_id IN (SELECT client_id FROM ${active_clients})) IS NOT TRUE THEN 'client'
    END AS motif
    FROM appels_api WHERE operation = 'creer_contrat'
)
SELECT appel_id, motif,
    CASE WHEN motif IS NULL THEN (SELECT coalesce(max(contrat_id), 0) FROM contrats)
        + row_number() OVER (PARTITION BY motif ORDER BY date_appel, appel_id)
    END AS contrat_id,
    client_id, if(motif IS NULL, 'actif', NULL) AS statut, prime_mensuelle, date_debut, date_fin,
    type_couverture, if(motif IS NULL, date_appel, NULL) AS date_creation,
    if(motif IS NULL, date_appel, NULL) AS date_maj_prime
FROM checked
