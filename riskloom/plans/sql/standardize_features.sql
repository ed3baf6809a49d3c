SELECT dossier_id, coalesce(
    (COLUMNS(* EXCLUDE (dossier_id)) - avg(COLUMNS(* EXCLUDE (dossier_id))) OVER ())
        / nullif(stddev_pop(COLUMNS(* EXCLUDE (dossier_id))) OVER (), 0),
    0
) AS '\0'
FROM (SELECT * EXCLUDE (region) FROM ${usable_costs})
