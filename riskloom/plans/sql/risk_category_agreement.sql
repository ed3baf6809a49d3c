WITH pairs AS (
    SELECT categorie AS truth, categorie_risque AS guess
    FROM predictions JOIN ${risk_classes} ON cout_predit >= cost_from AND cout_predit < cost_below
    WHERE categorie_risque IN (SELECT categorie FROM ${risk_classes})
), classes AS (
    SELECT categorie, count(*) FILTER (truth = categorie) AS actual,
        count(*) FILTER (guess = categorie) AS guessed, count(*) FILTER (truth = guess) AS hits,
        if(hits = 0, 0, 10000 * hits / guessed) AS p, if(hits = 0, 0, 10000 * hits / actual) AS r,
        20000 * hits / (actual + guessed) AS f
    FROM ${risk_classes} JOIN pairs ON categorie IN (truth, guess)
    GROUP BY categorie
)
SELECT categorie, actual::BIGINT AS nb_reels, guessed::BIGINT AS nb_predits,
    hits::BIGINT AS nb_justes,
    round(p) / 10000 AS precision, round(r) / 10000 AS rappel, round(f) / 10000 AS f1,
    (SELECT round(10000 * count(*) FILTER (truth = guess) / count(*)) / 10000 FROM pairs)
        AS exactitude
FROM (
    FROM classes
    UNION ALL
    SELECT 'macro', sum(actual), sum(guessed), sum(hits), avg(p), avg(r), avg(f)
    FROM classes HAVING count(*) > 0
)
