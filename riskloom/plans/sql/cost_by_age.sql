SELECT age, round(avg(cout_predit), 2) AS cout_moy FROM profils WHERE age IS NOT NULL GROUP BY age
