SELECT count(*) AS nb_total, round(avg(cout_predit), 2) AS cout_moy,
    round(avg(score_risque), 4) AS score_risque_moy,
    round(10 * sum(age) / count(age)) / 10 AS age_moy,
    round(10000 * sum(fumeur::INT) / count(fumeur)) / 100 AS pct_fumeurs,
    round(round(10000 * sum(fumeur::INT) / count(fumeur)) / 10) / 10 AS taux_fumeurs
FROM profils
