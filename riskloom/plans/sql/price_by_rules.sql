SELECT dossier_id, charges AS cout, categorie AS categorie_risque, decision, coefficient,
    round(charges * coefficient, 2)::DECIMAL(12, 2) AS prime,
    (round(charges * 100 / 12) / 100)::DECIMAL(10, 2) AS cout_mensuel,
    (round(prime * 100 / 12) / 100)::DECIMAL(10, 2) AS prime_mensuelle,
    (prime - charges)::DECIMAL(10, 2) AS marge
FROM frais_medicaux JOIN ${risk_classes} ON charges >= cost_from AND charges < cost_below
