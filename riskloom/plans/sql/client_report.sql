SELECT client_id, age, upper(sexe[1]) || lower(sexe[2:]) AS sexe, round(imc, 1) AS imc, enfants,
    if(fumeur, 'Oui', 'Non') AS fumeur, upper(region[1]) || lower(region[2:]) AS region,
    coalesce(email, '') AS email
FROM ${active_clients}
