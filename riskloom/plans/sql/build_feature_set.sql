SELECT dossier_id, age, sex AS sexe, bmi AS imc, children AS enfants, smoker AS fumeur,
    region_northwest, region_southeast, region_southwest, charges, categorie AS categorie_risque
FROM ${usable_costs} JOIN ${risk_classes} ON charges >= cost_from AND charges < cost_below
