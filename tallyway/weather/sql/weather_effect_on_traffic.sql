WITH compared AS (
    SELECT
        description,
        vehicle_type,
        vehicle_count,
        avg(vehicle_count) OVER (
            PARTITION BY vehicle_type, count_point_id, direction_of_travel, hour
        ) AS baseline
    FROM {{vehicle_values}} JOIN {{weather_matches}} USING (local_authoirty_ons_code, count_time)
    WHERE description IS NOT NULL AND vehicle_count >= 0
)
SELECT
    description,
    vehicle_type,
    count(*) AS observations,
    CAST(sum(vehicle_count) AS BIGINT) AS vehicle_total,
    sum(baseline) AS expected_total,
    sum(vehicle_count) / nullif(sum(baseline), 0) AS effect
FROM compared
GROUP BY ALL
