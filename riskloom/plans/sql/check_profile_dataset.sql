WITH regional AS (
    SELECT avg(imc) AS bmi, 100 * sum(fumeur::INT) / count(fumeur) AS smoking
    FROM profils WHERE region IS NOT NULL GROUP BY region
), offences AS (
    SELECT count(*) FILTER (age NOT BETWEEN 18 AND 64) AS age,
        count(*) FILTER (round(imc::DOUBLE * 100) NOT BETWEEN 1596 AND 5313) AS imc,
        count(*) FILTER (cout_predit NOT BETWEEN 1121 AND 63770) AS cout_predit,
        count(*) FILTER (score_risque NOT BETWEEN 0 AND 1) AS score_risque,
        count(*) FILTER (sexe NOT IN ('homme', 'femme')) AS sexe,
        count(*) FILTER (fumeur IS NULL) AS fumeur
    FROM profils
), checks(controle, valeur, ok) AS (
    SELECT controle, nb, nb = 0 FROM offences UNPIVOT (nb FOR controle IN (COLUMNS(*)))
    UNION ALL SELECT 'lignes', count(*) AS n, n > 0 FROM profils
    UNION ALL
    SELECT 'pct_fumeurs', 100 * sum(fumeur::INT) / count(fumeur) AS pct, pct BETWEEN 17.5 AND 23.5
    FROM profils
    UNION ALL SELECT 'ecart_imc', max(bmi) - min(bmi) AS gap, gap > 2 FROM regional
    UNION ALL SELECT 'ecart_fumeurs', max(smoking) - min(smoking) AS gap, gap > 3 FROM regional
)
SELECT controle, valeur::DOUBLE AS valeur, coalesce(ok, false) AS ok FROM checks
