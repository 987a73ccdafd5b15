SELECT local_authoirty_ons_code, count_time, count_rows, weather_time, description
FROM {{counted_hours}}
LEFT JOIN {{parse_weather_reports}}
    ON ons = local_authoirty_ons_code
    AND weather_time > count_time - 86400 AND weather_time < count_time + 86400
QUALIFY row_number() OVER (
    PARTITION BY local_authoirty_ons_code, count_time
    ORDER BY abs(count_time - weather_time), weather_time, description
) = 1
