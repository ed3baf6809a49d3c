SELECT region, count(*) AS nb, round(avg(cost), 2) AS cout_moy, round(median(cost), 2) AS cout_med,
    round(stddev_samp(cost), 2) AS cout_std, round(min(cost), 2) AS cout_min,
    round(max(cost), 2) AS cout_max
FROM (SELECT region, cout_predit::DOUBLE AS cost FROM profils)
GROUP BY region
