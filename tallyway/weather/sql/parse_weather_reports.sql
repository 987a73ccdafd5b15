SELECT ons, weather_time, description FROM {{judged_weather_lines}} WHERE reason IS NULL
