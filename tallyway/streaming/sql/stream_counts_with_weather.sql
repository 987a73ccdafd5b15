SELECT * FROM {{weather_matches}}
