SELECT * EXCLUDE (collecte_id, nom_region) FROM ${readings}
