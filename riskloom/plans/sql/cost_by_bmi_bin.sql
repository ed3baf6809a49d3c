SELECT floor(imc::DOUBLE / 2)::BIGINT * 2 AS imc_bin, round(avg(cout_predit), 2) AS cout_moy
FROM profils WHERE imc IS NOT NULL GROUP BY imc_bin
