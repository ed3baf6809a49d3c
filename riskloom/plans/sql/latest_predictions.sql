SELECT client_id, prediction_id, categorie_risque, prime, age, sexe, imc, enfants, fumeur, region
FROM ${decoded_predictions} WHERE rang = 1
