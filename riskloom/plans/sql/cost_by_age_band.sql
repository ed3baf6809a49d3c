SELECT tranche_age, list_position(['jeune', 'adulte', 'senior', 'senior+'], tranche_age) AS ordre,
    count(*) AS nb, round(avg(cost), 2) AS cout_moy, round(median(cost), 2) AS cout_med,
    round(stddev_samp(cost), 2) AS cout_std, round(min(cost), 2) AS cout_min,
    round(max(cost), 2) AS cout_max
FROM (SELECT tranche_age, cout_predit::DOUBLE AS cost FROM ${build_profile_dataset})
WHERE tranche_age IS NOT NULL
GROUP BY tranche_age
