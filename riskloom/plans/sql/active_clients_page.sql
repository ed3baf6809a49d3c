SELECT row_number() OVER (ORDER BY client_id) AS rang, client_id, age, sexe, imc, enfants, fumeur,
    region AS nom_region
FROM ${active_clients}
QUALIFY rang BETWEEN 101 AND 200
