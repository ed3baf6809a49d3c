SELECT contrat_id, client_id,
    upper(type_couverture[1]) || lower(type_couverture[2:]) AS type_couverture,
    upper(statut[1]) || lower(statut[2:]) AS statut,
    translate(format('{:,.2f}', c.prime_mensuelle::DOUBLE), ',.', ' ,') AS prime_mensuelle,
    translate(format('{:,.2f}', (12 * c.prime_mensuelle)::DOUBLE), ',.', ' ,') AS prime_annuelle,
    date_debut::VARCHAR AS debut, coalesce(date_fin::VARCHAR, '—') AS fin
FROM contrats c
