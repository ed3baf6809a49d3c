SELECT age, sexe, imc, enfants, fumeur, region, cout_predit, categorie AS categorie_risque,
    decision,
    round(cout_predit::DOUBLE * (profile_coefficient * 100)::INT) / 100 AS prime, score_risque,
    CASE WHEN cout_predit > -1 THEN ln(1 + cout_predit::DOUBLE) END AS cout_log,
    CASE
        WHEN age <= 30 THEN 'jeune' WHEN age <= 45 THEN 'adulte'
        WHEN age <= 55 THEN 'senior' WHEN age > 55 THEN 'senior+'
    END AS tranche_age,
    CASE
        WHEN imc < 18.5 THEN 'sous-poids' WHEN imc < 25 THEN 'normal'
        WHEN imc < 30 THEN 'surpoids' WHEN imc >= 30 THEN 'obese'
    END AS categorie_imc
FROM profils LEFT JOIN ${risk_classes} ON cout_predit >= cost_from AND cout_predit < cost_below
