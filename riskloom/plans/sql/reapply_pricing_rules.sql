WITH priced AS (
    SELECT p.*, rules.coefficient, rules.decision AS due_decision,
        round(cout_predit * coefficient, 2)::DECIMAL(12, 2) AS due,
        CASE
            WHEN coalesce(categorie_risque, '') NOT IN (SELECT categorie FROM ${risk_classes})
                THEN 'categorie'
            WHEN cout_predit IS NULL THEN 'cout'
        END AS motif
    FROM predictions p
    LEFT JOIN ${risk_classes} rules ON categorie = categorie_risque AND cout_predit IS NOT NULL
)
SELECT prediction_id, client_id, motif, coefficient, due AS prime, due_decision AS decision,
    CASE
        WHEN motif IS NULL THEN coalesce(priced.prime = due AND priced.decision = due_decision, false)
    END AS conforme
FROM priced
