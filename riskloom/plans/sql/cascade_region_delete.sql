WITH region AS (FROM regions WHERE nom_region = 'northwest'),
clients AS (FROM assures SEMI JOIN region USING (region_id))
SELECT 'regions' AS nom_table, region_id AS cle, NULL::BIGINT AS cle_parent FROM region
UNION ALL SELECT 'assures', client_id, region_id FROM clients
UNION ALL
SELECT 'predictions', prediction_id, client_id FROM predictions SEMI JOIN clients USING (client_id)
UNION ALL SELECT 'contrats', contrat_id, client_id FROM contrats SEMI JOIN clients USING (client_id)
