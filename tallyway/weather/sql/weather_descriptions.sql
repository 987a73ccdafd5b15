SELECT DISTINCT dimension_description AS description FROM {{judged_weather_lines}}
