SELECT client_id, date_suppression, a_un_compte AS compte_a_revoquer
FROM assures
WHERE date_suppression < TIMESTAMP '2026-06-01' - INTERVAL 180 DAY
    AND (nom != '' OR prenom != '' OR email != '' OR telephone != '')
