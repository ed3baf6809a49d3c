-- The distinct weather answers that are readings.
WITH quoted AS (
    -- Quoting the numbers keeps their digits from passing through a float.
    SELECT * REPLACE (
        regexp_replace(donnees, '("(?:temp|humidity|1h)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
            AS donnees
    )
    FROM meteo_brute WHERE statut_http = 200 AND json_valid(donnees)
), written AS (
    SELECT DISTINCT reponse_id, collecte_id, region_id, nom_region, date_collecte,
        try(donnees ->> '$.main.temp') AS temperature,
        try(donnees ->> '$.main.humidity') AS humidity,
        coalesce(try(donnees ->> '$.rain.1h'), '0') AS rain
    FROM quoted JOIN regions USING (nom_region)
)
SELECT reponse_id, collecte_id, region_id, nom_region,
    try_cast(temperature AS DECIMAL(5, 2)) AS temperature_moy,
    try_cast(humidity AS DECIMAL(5, 2)) AS humidite_moy,
    try_cast(rain AS DECIMAL(5, 2)) AS precipitations,
    ['hiver', 'printemps', 'ete', 'automne'][month(date_collecte) % 12 // 3 + 1] AS saison,
    date_collecte
FROM written
WHERE temperature_moy BETWEEN -50 AND 60 AND humidite_moy BETWEEN 0 AND 100 AND precipitations >= 0
