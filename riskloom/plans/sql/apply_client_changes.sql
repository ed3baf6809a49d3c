WITH updates AS (
    SELECT *, unnest(champs) AS champ, (date_appel, appel_id) AS moment
    FROM ${client_calls}
    WHERE operation = 'modifier_client' AND NOT list_has_any(champs, broken)
), last_values AS (
    -- A list of one value tells a field that is set to null from one that is not set.
    SELECT client_id,
        arg_max([nom], moment) FILTER (champ = 'nom') AS nom,
        arg_max([prenom], moment) FILTER (champ = 'prenom') AS prenom,
        arg_max([email], moment) FILTER (champ = 'email') AS email,
        arg_max([telephone], moment) FILTER (champ = 'telephone') AS telephone,
        arg_max(age, moment) FILTER (champ = 'age') AS age,
        arg_max(sexe, moment) FILTER (champ = 'sexe') AS sexe,
        arg_max(imc, moment) FILTER (champ = 'imc') AS imc,
        arg_max(enfants, moment) FILTER (champ = 'enfants') AS enfants,
        arg_max(fumeur, moment) FILTER (champ = 'fumeur') AS fumeur,
        arg_max(region_id, moment) FILTER (champ = 'region_id') AS region_id,
        max(date_appel) AS modified
    FROM updates
    WHERE champ IN (
        'nom', 'prenom', 'email', 'telephone', 'age', 'sexe', 'imc', 'enfants', 'fumeur',
        'region_id'
    )
    GROUP BY client_id
), deletions AS (
    SELECT client_id, max(date_appel) AS deleted
    FROM appels_api WHERE operation = 'supprimer_client' GROUP BY client_id
)
SELECT a.* REPLACE (
    coalesce(u.nom, [a.nom])[1] AS nom, coalesce(u.prenom, [a.prenom])[1] AS prenom,
    coalesce(u.email, [a.email])[1] AS email, coalesce(u.telephone, [a.telephone])[1] AS telephone,
    coalesce(u.age, a.age) AS age, coalesce(u.sexe, a.sexe) AS sexe, coalesce(u.imc, a.imc) AS imc,
    coalesce(u.enfants, a.enfants) AS enfants, coalesce(u.fumeur, a.fumeur) AS fumeur,
    coalesce(u.region_id, a.region_id) AS region_id,
    coalesce(modified, date_modification) AS date_modification,
    coalesce(deleted, date_suppression) AS date_suppression
)
FROM assures a LEFT JOIN last_values u USING (client_id) LEFT JOIN deletions USING (client_id)
