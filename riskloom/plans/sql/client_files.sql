WITH elements(client_id, place, section, element_id, date_element, libelle, monthly, yearly) AS (
    SELECT client_id, [0, 0], 'profil', client_id, date_creation, region, NULL, NULL
    FROM ${active_clients}
    UNION ALL
    SELECT client_id, [1, contrat_id], 'contrat', contrat_id, date_creation, statut,
    prime_mensuelle,
        12 * prime_mensuelle
    FROM contrats
    UNION ALL
    SELECT client_id, [2, rang], 'prediction', prediction_id, date_prediction, categorie_risque,
        prime_mensuelle, prime
    FROM ${decoded_predictions}
)
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY place) AS rang, section,
    element_id, date_element, libelle, monthly::DECIMAL(10, 2) AS prime_mensuelle,
    yearly::DECIMAL(12, 2) AS prime_annuelle
FROM elements SEMI JOIN ${active_clients} USING (client_id)
