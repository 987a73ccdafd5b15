WITH all_lines AS (SELECT value FROM weather_lines UNION ALL SELECT value FROM late_weather_lines),
afterwards AS (WITH weather_lines AS (SELECT * FROM all_lines) SELECT * FROM {{weather_matches}})
SELECT
    local_authoirty_ons_code,
    count_time,
    count_rows,
    earlier.weather_time AS old_weather_time,
    earlier.description AS old_description,
    afterwards.weather_time AS new_weather_time,
    afterwards.description AS new_description
FROM {{weather_matches}} AS earlier
JOIN afterwards USING (local_authoirty_ons_code, count_time, count_rows)
WHERE earlier.weather_time IS DISTINCT FROM afterwards.weather_time
    OR earlier.description IS DISTINCT FROM afterwards.description
