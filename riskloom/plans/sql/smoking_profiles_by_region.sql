SELECT region, count(*) AS nb_fumeurs FROM profils WHERE fumeur GROUP BY region
