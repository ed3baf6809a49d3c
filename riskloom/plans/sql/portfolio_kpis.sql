SELECT (SELECT count(*) FROM assures WHERE date_suppression IS NULL) AS nb_clients_actifs,
    (SELECT count(*) FROM contrats WHERE statut = 'actif') AS nb_contrats_actifs,
    count(*) FILTER (categorie_risque IN ('faible', 'moyen', 'eleve', 'critique'))
        AS nb_predictions,
    count(*) FILTER (categorie_risque = 'faible') AS nb_faible,
    count(*) FILTER (categorie_risque = 'moyen') AS nb_moyen,
    count(*) FILTER (categorie_risque = 'eleve') AS nb_eleve,
    count(*) FILTER (categorie_risque = 'critique') AS nb_critique,
    (round(sum(cout_predit) * 100 / count(cout_predit)) / 100)::DECIMAL(10, 2) AS cout_moyen_predit
FROM predictions
