SELECT categorie_risque, count(*) AS nb_predictions,
    (round(100 * sum(cout_predit) / count(cout_predit)) / 100)::DECIMAL(10, 2) AS cout_moyen_predit,
    (round(100 * sum(prime) / count(prime)) / 100)::DECIMAL(10, 2) AS prime_moyenne
FROM predictions JOIN ${active_clients} USING (client_id)
GROUP BY categorie_risque
