WITH gaps AS (
    SELECT
        ons,
        weather_time AS last_before,
        lead(weather_time) OVER (PARTITION BY ons ORDER BY weather_time) AS first_after
    FROM (SELECT DISTINCT ons, weather_time FROM {{parse_weather_reports}})
)
SELECT
    ons,
    last_before,
    first_after,
    count(*) AS stranded_rows,
    count(DISTINCT count_point_id) AS count_points
FROM gaps
JOIN {{timed_counts}}
    ON ons = local_authoirty_ons_code
    AND count_time BETWEEN last_before + 86400 AND first_after - 86400
GROUP BY ALL
