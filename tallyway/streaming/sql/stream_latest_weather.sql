SELECT ons, weather_time, description, count(*) OVER (PARTITION BY ons) AS reports
FROM {{parse_weather_reports}}
QUALIFY row_number() OVER (PARTITION BY ons ORDER BY weather_time DESC, description) = 1
