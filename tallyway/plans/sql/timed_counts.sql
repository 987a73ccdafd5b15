SELECT
    *,
    date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', count_date))
        + (CAST(hour AS BIGINT) - hour(count_date)) * 3600 AS count_time,
    [
        pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs,
        hgvs_2_rigid_axle, hgvs_3_rigid_axle, hgvs_4_or_more_rigid_axle,
        hgvs_3_or_4_articulated_axle, hgvs_5_articulated_axle, hgvs_6_articulated_axle
    ] AS vehicle_counts,
    road_name IS NOT NULL AND road_category IS NOT NULL AND road_type IS NOT NULL
        AND start_junction_road_name IS NOT NULL AND end_junction_road_name IS NOT NULL AS has_road
FROM traffic_counts
