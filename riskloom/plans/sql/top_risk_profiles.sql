SELECT row_number() OVER (ORDER BY score_risque_moy DESC, tranche_age, categorie_imc, fumeur)
    AS rang, *
FROM (
    SELECT tranche_age, categorie_imc, fumeur, round(avg(score_risque), 4) AS score_risque_moy,
        count(*) AS nb
    FROM ${build_profile_dataset}
    WHERE age IS NOT NULL AND imc IS NOT NULL AND fumeur IS NOT NULL
    GROUP BY ALL
)
QUALIFY rang <= 10
