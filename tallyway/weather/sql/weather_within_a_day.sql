WITH frequencies AS (
    SELECT local_authoirty_ons_code, count_time, description, count(description) AS n
    FROM {{counted_hours}}
    LEFT JOIN {{parse_weather_reports}}
        ON ons = local_authoirty_ons_code
        AND weather_time > count_time - 86400 AND weather_time < count_time + 86400
    GROUP BY ALL
)
SELECT
    local_authoirty_ons_code,
    count_time,
    CAST(sum(n) AS BIGINT) AS reports,
    count(description) AS descriptions,
    first(description ORDER BY n DESC, description) AS prevailing,
    max(n) AS prevailing_reports
FROM frequencies
GROUP BY ALL
