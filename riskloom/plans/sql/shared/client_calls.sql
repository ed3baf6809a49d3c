-- The distinct calls, with the list of the client fields whose value breaks its rule.
SELECT DISTINCT *, list_filter([
    if(length(nom) > 100, 'nom', NULL),
    if(length(prenom) > 100, 'prenom', NULL),
    if(age BETWEEN 18 AND 120, NULL, 'age'),
    if(sexe IN ('homme', 'femme'), NULL, 'sexe'),
    if(imc BETWEEN 10 AND 80, NULL, 'imc'),
    if(enfants BETWEEN 0 AND 10, NULL, 'enfants'),
    if(fumeur IS NULL, 'fumeur', NULL),
    if(region_id IN (SELECT region_id FROM regions), NULL, 'region_id'),
    if(length(email) > 255, 'email', NULL),
    if(length(telephone) > 20, 'telephone', NULL)
], lambda field: field IS NOT NULL) AS broken
FROM appels_api
