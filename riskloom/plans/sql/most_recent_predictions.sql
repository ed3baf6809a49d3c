SELECT DISTINCT ON (client_id) client_id, date_prediction, prediction_id, categorie_risque, prime,
    age, sexe, imc, enfants, fumeur, region
FROM ${decoded_predictions}
ORDER BY date_prediction DESC, prediction_id DESC
