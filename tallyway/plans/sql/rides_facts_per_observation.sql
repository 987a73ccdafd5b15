WITH kept AS (
    SELECT *
    FROM {{timed_counts}}
    WHERE count_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY count_point_id, direction_of_travel, count_time
        ORDER BY
            local_authoirty_ons_code, road_name, road_category, road_type,
            start_junction_road_name, end_junction_road_name, vehicle_counts
    ) = 1
)
SELECT
    count_point_id,
    direction_of_travel,
    local_authoirty_ons_code,
    unnest(vehicle_counts) AS vehicle_count,
    count_time AS d_time_id,
    description,
    road_name, road_category, road_type, start_junction_road_name, end_junction_road_name,
    unnest(range(1, 12)) AS d_vehicle_type_id
FROM kept LEFT JOIN {{weather_matches}} USING (local_authoirty_ons_code, count_time)
