WITH written AS (
    SELECT client_id, rang, age, enfants, date_debut, if(fumeur, 'True', 'False') AS fumeur,
        COLUMNS('^(imc|prime_mensuelle|prime_annuelle)$')::DOUBLE::VARCHAR,
        coalesce(regexp_replace(
            replace(COLUMNS('^(sexe|region|email|telephone|type_couverture|statut)$'), '"', '""'),
            '(?s)^.*[,"\r\n].*$', '"\0"'
        ), '')
    FROM ${export_personal_data}
)
SELECT client_id, unnest(range(1, 7)) AS ligne, unnest([
    'Mes informations',
    'age,sexe,imc,enfants,fumeur,region,email,telephone',
    concat_ws(',', age, sexe, imc, enfants, fumeur, region, email, telephone),
    '',
    'Mon contrat',
    'type_couverture,statut,prime_mensuelle,prime_annuelle,date_debut'
]) AS texte
FROM written WHERE rang <= 1
UNION ALL
SELECT client_id, rang + 6,
    concat_ws(',', type_couverture, statut, prime_mensuelle, prime_annuelle, date_debut)
FROM written WHERE rang > 0
