SELECT 'assures.region_id' AS controle, region_id::VARCHAR AS valeur, count(*) AS nb
FROM assures ANTI JOIN regions USING (region_id) GROUP BY ALL
UNION ALL
SELECT 'predictions.client_id', client_id::VARCHAR, count(*)
FROM predictions ANTI JOIN assures USING (client_id) GROUP BY ALL
UNION ALL
SELECT 'contrats.client_id', client_id::VARCHAR, count(*)
FROM contrats ANTI JOIN assures USING (client_id) GROUP BY ALL
UNION ALL
SELECT 'articles_bruts.url_source',
    regexp_replace(url_source, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS url,
    count(DISTINCT brut_id) AS records
FROM articles_bruts WHERE url != '' GROUP BY url HAVING records > 1
