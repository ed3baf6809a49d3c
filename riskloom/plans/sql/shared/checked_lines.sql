-- The delivered data lines with a client's fields, and the reason if they can't become one.
WITH split AS (
    SELECT *, [
        lower(trim(regexp_replace(x, '^"(.*)" *$', '\1'), ' '))
        FOR x IN regexp_extract_all(texte || ',', '("(?:[^"]|"")*"? *|[^,]*),', 1)
    ] AS f
    FROM lignes_csv
    WHERE trim(texte, ' ') != '' AND texte != 'age,sex,bmi,children,smoker,region,charges'
)
SELECT ligne_id, fichier, texte, region_id, nom_region,
    CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN try_cast(f[1] AS INT) END AS age,
    CASE f[2] WHEN 'male' THEN 'homme' WHEN 'female' THEN 'femme' END AS sexe,
    try_cast(f[3] AS DECIMAL(5, 2)) AS imc,
    CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS INT) END AS enfants,
    CASE f[5] WHEN 'yes' THEN true WHEN 'no' THEN false END AS fumeur,
    CASE
        WHEN len(f) != 7 OR age IS NULL OR enfants IS NULL
            OR NOT regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)') THEN 'format'
        WHEN region_id IS NULL THEN 'region'
        WHEN sexe IS NULL THEN 'sex'
        WHEN fumeur IS NULL THEN 'smoker'
        WHEN age NOT BETWEEN 18 AND 120 THEN 'age'
        WHEN imc IS NULL OR imc NOT BETWEEN 10 AND 80 THEN 'bmi'
        WHEN enfants < 0 THEN 'children'
    END AS motif
FROM split LEFT JOIN regions ON nom_region = f[6]
