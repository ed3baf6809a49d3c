WITH grouped AS (
    SELECT unnest(['tous', 'smoker', 'sex', 'region']) AS dimension,
        unnest(['tous', if(smoker = 1, 'yes', 'no'), if(sex = 1, 'female', 'male'), region])
            AS groupe,
        (charges * 100)::DOUBLE AS cents
    FROM ${usable_costs}
), fenced AS (
    SELECT *, quantile_cont(cents, 0.25) OVER box AS low,
    quantile_cont(cents, 0.75) OVER box AS high,
        cents BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM grouped WINDOW box AS (PARTITION BY dimension, groupe)
)
SELECT dimension, groupe, count(*) AS nb, avg(cents) / 100 AS moyenne,
    stddev_samp(cents) / 100 AS ecart_type, min(cents) / 100 AS minimum, min(low) / 100 AS q1,
    median(cents) / 100 AS mediane, min(high) / 100 AS q3, max(cents) / 100 AS maximum,
    min(cents) FILTER (inside) / 100 AS moustache_basse,
    max(cents) FILTER (inside) / 100 AS moustache_haute,
    count(*) FILTER (NOT inside) AS nb_extremes
FROM fenced GROUP BY dimension, groupe
