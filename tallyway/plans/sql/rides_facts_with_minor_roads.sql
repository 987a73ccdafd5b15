WITH kept AS (
    SELECT *
    FROM {{timed_counts}}
    JOIN {{loadable_reports}}
        ON ons = local_authoirty_ons_code AND abs(count_time - weather_time) < 86400
    QUALIFY row_number() OVER (
        PARTITION BY
            count_time,
            road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
        ORDER BY
            abs(count_time - weather_time), weather_time, description,
            local_authoirty_ons_code, direction_of_travel NULLS LAST, vehicle_counts
    ) = 1
)
SELECT
    direction_of_travel,
    local_authoirty_ons_code,
    unnest(vehicle_counts) AS vehicle_count,
    count_time AS d_time_id,
    description,
    road_name, road_category, road_type, start_junction_road_name, end_junction_road_name,
    unnest(range(1, 12)) AS d_vehicle_type_id
FROM kept
