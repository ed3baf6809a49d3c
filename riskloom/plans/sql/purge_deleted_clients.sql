SELECT *, false AS anonymise FROM assures ANTI JOIN ${purge_candidates} USING (client_id)
UNION ALL
SELECT * REPLACE (
    NULL AS nom, NULL AS prenom, NULL AS email, NULL AS telephone,
    TIMESTAMP '2026-06-01' AS date_modification
), true
FROM assures SEMI JOIN ${purge_candidates} USING (client_id)
