WITH clients AS ${seed_portfolio},
counts(rubrique, valeur, nb) AS (
    SELECT 'table', 'regions', count(*) FROM regions
    UNION ALL SELECT 'table', 'assures', count(*) FROM clients
    UNION ALL VALUES ('table', 'predictions', 0), ('table', 'contrats', 0)
    UNION ALL SELECT 'sexe', 'homme', count(*) FROM clients WHERE sexe = 'homme'
    UNION ALL SELECT 'sexe', 'femme', count(*) FROM clients WHERE sexe = 'femme'
    UNION ALL SELECT 'fumeur', 'oui', count(*) FROM clients WHERE fumeur
    UNION ALL SELECT 'fumeur', 'non', count(*) FROM clients WHERE NOT fumeur
    UNION ALL
    SELECT 'region', nom_region, count(client_id)
    FROM regions LEFT JOIN clients USING (region_id) GROUP BY nom_region
)
SELECT *, CASE
    WHEN rubrique != 'table' THEN round(1000 * nb / (SELECT nullif(count(*), 0) FROM clients)) / 10
END AS pct
FROM counts
