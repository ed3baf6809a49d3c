SELECT client_id, count(contrat_id) OVER (PARTITION BY client_id ORDER BY contrat_id) AS rang,
    age, sexe, imc, enfants, fumeur, region, email, telephone, type_couverture, statut,
    prime_mensuelle, (12 * prime_mensuelle)::DECIMAL(12, 2) AS prime_annuelle, date_debut
FROM ${active_clients} LEFT JOIN contrats USING (client_id)
WHERE a_un_compte
