WITH times AS (
    SELECT ons, weather_time, min(description) AS description
    FROM {{parse_weather_reports}}
    GROUP BY ons, weather_time
),
marked AS (
    SELECT
        *,
        description IS DISTINCT FROM lag(description) OVER in_order
            OR weather_time - lag(weather_time) OVER in_order >= 86400 AS starts
    FROM times
    WINDOW in_order AS (PARTITION BY ons ORDER BY weather_time)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY ons ORDER BY weather_time) AS spell FROM marked
)
SELECT
    ons,
    min(weather_time) AS start_time,
    max(weather_time) AS end_time,
    count(*) AS report_times,
    description
FROM numbered
GROUP BY ons, spell, description
