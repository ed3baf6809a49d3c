SELECT client_id, prediction_id, decision, prime, p.prime_mensuelle
FROM ${active_clients}
ANTI JOIN contrats USING (client_id)
LEFT JOIN (FROM ${decoded_predictions} WHERE rang = 1) p USING (client_id)
