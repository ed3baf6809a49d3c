WITH trimmed AS (
    SELECT DISTINCT * REPLACE (
        regexp_replace(nom, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nom,
        regexp_replace(prenom, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS prenom
    )
    FROM appels_api WHERE operation = 'creer_client'
), tidy AS (
    SELECT appel_id, nullif(upper(nom[1]) || nom[2:], '') AS nom,
        nullif(upper(prenom[1]) || prenom[2:], '') AS prenom, region_id, age, sexe, imc, enfants,
        fumeur, coalesce(a_un_compte, false) AS a_un_compte, nullif(email, '') AS email,
        nullif(telephone, '') AS telephone, date_appel AS date_creation
    FROM trimmed
), verdicts AS (
    SELECT appel_id, CASE
        WHEN length(nom) > 100 THEN 'nom'
        WHEN length(prenom) > 100 THEN 'prenom'
        WHEN (age BETWEEN 18 AND 120) IS NOT TRUE THEN 'age'
        WHEN (sexe IN ('homme', 'femme')) IS NOT TRUE THEN 'sexe'
        WHEN (imc BETWEEN 10 AND 80) IS NOT TRUE THEN 'imc'
        WHEN (enfants BETWEEN 0 AND 10) IS NOT TRUE THEN 'enfants'
        WHEN fumeur IS NULL THEN 'fumeur'
        WHEN (region_id IN (SELECT region_id FROM regions)) IS NOT TRUE THEN 'region_id'
        WHEN length(email) > 255 THEN 'email'
        WHEN length(telephone) > 20 THEN 'telephone'
    END AS motif
    FROM tidy
), created AS (
    SELECT (SELECT coalesce(max(client_id), 0) FROM assures)
        + row_number() OVER (ORDER BY date_creation, appel_id) AS client_id, tidy.*
    FROM tidy JOIN verdicts USING (appel_id) WHERE motif IS NULL
)
SELECT * FROM verdicts LEFT JOIN created USING (appel_id)
