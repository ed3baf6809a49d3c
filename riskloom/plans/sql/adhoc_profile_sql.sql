WITH profiles AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS in_region FROM ${build_profile_dataset}
)
SELECT region, decision, count(*) AS nb, count(*) / max(in_region) AS part_region,
    count(*) FILTER (cout_predit > 20000) AS nb_au_dessus,
    sum(cout_predit::DOUBLE) AS cout_total, sum(prime::DOUBLE) AS prime_totale
FROM profiles
GROUP BY region, decision
