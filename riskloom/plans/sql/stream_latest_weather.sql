SELECT * FROM ${latest_weather}
