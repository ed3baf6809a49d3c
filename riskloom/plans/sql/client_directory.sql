WITH first_contracts AS (
    SELECT DISTINCT ON (client_id) client_id, contrat_id, statut FROM contrats ORDER BY contrat_id
), named AS (
    SELECT client_id, region, a_un_compte, list_filter([
        regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR part IN [prenom, nom]
    ], lambda part: part != '') AS parts
    FROM ${active_clients}
)
SELECT client_id,
    row_number() OVER (
        ORDER BY coalesce(categorie_risque, '') = '',
            list_position(['critique', 'eleve', 'moyen', 'faible'], categorie_risque) NULLS LAST,
            client_id
    ) AS rang,
    if(parts = [], 'client ' || client_id, array_to_string(parts, ' ')) AS identite,
    named.region AS nom_region, a_un_compte, contrat_id, statut,
    coalesce(statut = 'actif', false) AS contrat_actif, categorie_risque,
    coalesce(contrat_id IN (SELECT contrat_id FROM ${stale_premiums}), false) AS prime_a_verifier
FROM named
LEFT JOIN first_contracts USING (client_id)
LEFT JOIN ${latest_predictions} USING (client_id)
