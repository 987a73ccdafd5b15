WITH fates AS (
    SELECT
        local_authoirty_ons_code,
        CASE
            WHEN count_time IS NULL THEN 'no_time'
            WHEN NOT has_road THEN 'no_road'
            WHEN NOT EXISTS (
                SELECT 1
                FROM {{loadable_reports}}
                WHERE ons = local_authoirty_ons_code AND abs(count_time - weather_time) < 86400
            ) THEN 'no_weather'
            ELSE 'ranked'
        END AS fate
    FROM {{timed_counts}}
    UNION ALL
    SELECT local_authoirty_ons_code, 'loaded' FROM {{load_rides_facts}} WHERE d_vehicle_type_id = 1
)
SELECT
    local_authoirty_ons_code,
    count(*) FILTER (fate != 'loaded') AS count_rows,
    count(*) FILTER (fate = 'no_time') AS no_time,
    count(*) FILTER (fate = 'no_road') AS no_road,
    count(*) FILTER (fate = 'no_weather') AS no_weather,
    count(*) FILTER (fate = 'ranked') - count(*) FILTER (fate = 'loaded') AS outranked,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM fates
GROUP BY local_authoirty_ons_code
