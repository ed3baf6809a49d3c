SELECT bin_min, bin_min + 5000 AS bin_max, count(*) AS nb
FROM (SELECT floor(cout_predit::DOUBLE / 5000)::BIGINT * 5000 AS bin_min FROM profils)
WHERE bin_min IS NOT NULL GROUP BY bin_min
