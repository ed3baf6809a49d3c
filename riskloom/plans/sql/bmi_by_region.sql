SELECT region, round(avg(imc), 2) AS imc_moy FROM profils GROUP BY region
