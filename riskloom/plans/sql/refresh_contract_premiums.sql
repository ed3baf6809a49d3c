WITH offers AS (
    SELECT client_id, prime_mensuelle AS amount
    FROM ${decoded_predictions} SEMI JOIN ${active_clients} USING (client_id)
    WHERE rang = 1 AND prime_mensuelle > 0
)
SELECT contrat_id, c.client_id, prime_mensuelle AS ancienne_prime,
    coalesce(amount, prime_mensuelle) AS prime_mensuelle,
    if(amount IS NULL, date_maj_prime, TIMESTAMP '2026-06-01') AS date_maj_prime,
    amount IS NOT NULL AS mis_a_jour
FROM contrats c LEFT JOIN offers o ON o.client_id = c.client_id AND statut = 'actif'
