SELECT round(quantile_cont(cost, 0.10), 2) AS p10, round(quantile_cont(cost, 0.25), 2) AS p25,
    round(quantile_cont(cost, 0.50), 2) AS p50, round(quantile_cont(cost, 0.75), 2) AS p75,
    round(quantile_cont(cost, 0.90), 2) AS p90, round(quantile_cont(cost, 0.95), 2) AS p95,
    round(quantile_cont(cost, 0.99), 2) AS p99
FROM (SELECT cout_predit::DOUBLE AS cost FROM profils)
