WITH counts(colonne, valeur, nb, attendu) AS (
    SELECT 'sex', sex, count(*), sex IN ('male', 'female', 'homme', 'femme')
    FROM frais_medicaux GROUP BY sex
    UNION ALL
    SELECT 'smoker', smoker, count(*), smoker IN ('yes', 'no', 'oui', 'non')
    FROM frais_medicaux GROUP BY smoker
    UNION ALL
    SELECT 'region', region, count(*),
    region IN ('northeast', 'northwest', 'southeast', 'southwest')
    FROM frais_medicaux GROUP BY region
    UNION ALL
    SELECT 'categorie_risque', categorie, count(charges), true
    FROM ${risk_classes}
    LEFT JOIN frais_medicaux ON charges >= greatest(cost_from, 0) AND charges < cost_below
    GROUP BY categorie
)
SELECT colonne, valeur, nb, nb / nullif(sum(nb) OVER (PARTITION BY colonne), 0) AS part, attendu
FROM counts WHERE valeur IS NOT NULL
