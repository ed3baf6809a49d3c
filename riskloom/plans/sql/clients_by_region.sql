WITH clients AS (
    SELECT *, (SELECT count(*) FROM predictions p WHERE p.client_id = a.client_id) AS scorings
    FROM assures a WHERE date_suppression IS NULL
)
SELECT nom_region, count(client_id) AS nb_clients,
    round(10 * sum(age) / nb_clients) / 10 AS age_moyen,
    min(age) AS age_min, max(age) AS age_max, round(100 * sum(imc) / nb_clients) / 100 AS imc_moyen,
    round(1000 * sum(fumeur::INT) / nb_clients) / 10 AS pct_fumeurs,
    round(100 * sum(enfants) / nb_clients) / 100 AS enfants_moyen,
    coalesce(sum(scorings), 0)::BIGINT AS nb_predictions
FROM regions LEFT JOIN clients USING (region_id)
GROUP BY nom_region
