SELECT row_number() OVER (ORDER BY ligne_id) AS client_id, ligne_id, region_id, age, sexe, imc,
    enfants, fumeur, false AS a_un_compte
FROM ${checked_lines} WHERE motif IS NULL
