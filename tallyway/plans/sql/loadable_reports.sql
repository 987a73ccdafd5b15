SELECT *
FROM {{parse_weather_reports}}
WHERE description IN (SELECT description FROM {{weather_descriptions}})
