WITH latest AS (
    SELECT local_authoirty_ons_code, count_time, weather_time, description
    FROM {{counted_hours}}
    JOIN {{parse_weather_reports}}
        ON ons = local_authoirty_ons_code AND count_time - weather_time BETWEEN 0 AND 86399
    QUALIFY row_number() OVER (
        PARTITION BY local_authoirty_ons_code, count_time ORDER BY weather_time DESC, description
    ) = 1
)
SELECT
    count_point_id, direction_of_travel, local_authoirty_ons_code, count_time,
    weather_time, description
FROM {{timed_counts}} LEFT JOIN latest USING (local_authoirty_ons_code, count_time)
