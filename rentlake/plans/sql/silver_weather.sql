-- uses: plausible_weather
SELECT * EXCLUDE (raw) FROM plausible_weather
