WITH windowed AS (
    SELECT
        *,
        (CAST(floor(count_time / 3600) AS BIGINT) - unnest([0, 1, 2])) * 3600 AS window_start
    FROM {{timed_counts}}
    WHERE count_time IS NOT NULL AND all_motor_vehicles >= 0
)
SELECT
    local_authoirty_ons_code,
    window_start,
    count(*) AS count_rows,
    CAST(sum(all_motor_vehicles) AS BIGINT) AS vehicle_total,
    max(all_motor_vehicles) AS highest
FROM windowed
GROUP BY ALL
