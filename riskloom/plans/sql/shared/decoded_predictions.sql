-- Every prediction with its place in the client's history and the inputs in its fingerprint.
WITH split AS (
    SELECT *, string_split(version_modele, '|') AS raw,
        CASE WHEN len(raw) = 7 AND raw[1] = 'v1'
            AND regexp_full_match(raw[4], '[+-]?(\d+\.?\d*|\.\d+)')
            AND list_bool_and([
                regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INT) IS NOT NULL
                FOR x IN [raw[2], raw[3], raw[5], raw[6]]
            ])
        THEN raw END AS fields
    FROM predictions
)
SELECT prediction_id, client_id,
    row_number() OVER (PARTITION BY client_id ORDER BY prediction_id DESC) AS rang,
    date_prediction, cout_predit, score_risque, categorie_risque, decision, prime,
    (round(prime * 100 / 12) / 100)::DECIMAL(10, 2) AS prime_mensuelle,
    fields[2]::INT AS age, fields[3]::INT AS sexe, fields[4]::DOUBLE AS imc,
    fields[5]::INT AS enfants, fields[6]::INT AS fumeur, fields[7] AS region
FROM split
