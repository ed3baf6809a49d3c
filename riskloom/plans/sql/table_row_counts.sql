SELECT 'regions' AS nom_table, count(*) AS nb FROM regions
UNION ALL SELECT 'assures', count(*) FROM assures
UNION ALL SELECT 'predictions', count(*) FROM predictions
UNION ALL SELECT 'contrats', count(*) FROM contrats
