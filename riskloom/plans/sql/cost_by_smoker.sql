SELECT fumeur, count(*) AS nb, round(avg(cout_predit), 2) AS cout_moy,
    round(avg(score_risque), 4) AS score_risque_moy
FROM profils GROUP BY fumeur
