SELECT * FROM ${decoded_predictions}
