SELECT value, reason, count(*) AS copies
FROM {{judged_weather_lines}}
WHERE reason IS NOT NULL
GROUP BY ALL
