WITH changes AS (
    SELECT contrat_id, date_appel, (date_appel, appel_id) AS moment,
        CASE
            WHEN operation = 'modifier_statut'
                AND a.statut IN ('actif', 'resilie', 'expire', 'suspendu') THEN a.statut
            WHEN operation = 'resilier' AND a.client_id = c.client_id THEN 'resilie'
        END AS status,
        CASE WHEN operation = 'modifier_prime' AND a.prime_mensuelle > 0
            THEN a.prime_mensuelle END AS premium,
        CASE WHEN operation = 'modifier_type'
            AND a.type_couverture IN ('basique', 'standard', 'premium', 'famille')
            THEN a.type_couverture END AS cover
    FROM appels_api a JOIN contrats c USING (contrat_id)
), last_values AS (
    SELECT contrat_id, arg_max(status, moment) AS status, arg_max(premium, moment) AS premium,
        arg_max(cover, moment) AS cover, max(date_appel) FILTER (premium IS NOT NULL) AS repriced
    FROM changes GROUP BY contrat_id
)
SELECT c.* REPLACE (
    coalesce(status, statut) AS statut, coalesce(premium, prime_mensuelle) AS prime_mensuelle,
    coalesce(cover, type_couverture) AS type_couverture,
    coalesce(repriced, date_maj_prime) AS date_maj_prime
)
FROM contrats c LEFT JOIN last_values USING (contrat_id)
