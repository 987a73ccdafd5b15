WITH gaps AS (
    SELECT local_authoirty_ons_code, count_time, min(abs(count_time - weather_time)) AS gap
    FROM {{counted_hours}} LEFT JOIN {{parse_weather_reports}} ON ons = local_authoirty_ons_code
    GROUP BY ALL
),
trials AS (
    SELECT
        local_authoirty_ons_code,
        gap,
        unnest([900, 3600, 21600, 86400, 604800]) AS tolerance_seconds
    FROM {{timed_counts}} JOIN gaps USING (local_authoirty_ons_code, count_time)
)
SELECT
    local_authoirty_ons_code,
    tolerance_seconds,
    count(*) AS count_rows,
    count(*) FILTER (gap < tolerance_seconds) AS matched_rows,
    avg(gap) FILTER (gap < tolerance_seconds) AS mean_gap
FROM trials
GROUP BY local_authoirty_ons_code, tolerance_seconds
