WITH rounded AS (
    SELECT region_id, COLUMNS(s.* EXCLUDE (nom_region))::VARCHAR::DECIMAL(18, 2)
    FROM stats_externes s JOIN regions USING (nom_region)
)
SELECT * FROM rounded
WHERE coalesce(taux_obesite BETWEEN 0 AND 100, true)
    AND coalesce(taux_tabagisme BETWEEN 0 AND 100, true)
    AND coalesce(esperance_vie BETWEEN 0.01 AND 999.99, true)
    AND coalesce(taux_diabete BETWEEN 0 AND 100, true)
    AND coalesce(medecins_pour_100k BETWEEN 0.01 AND 9999.99, true)
    AND coalesce(taux_non_assures BETWEEN 0 AND 100, true)
