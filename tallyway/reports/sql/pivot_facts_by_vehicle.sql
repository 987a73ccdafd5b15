WITH per_type AS (
    SELECT
        local_authoirty_ons_code,
        year,
        count(*) AS road_hours,
        vehicle_type,
        CAST(sum(vehicle_count) FILTER (vehicle_count >= 0) AS BIGINT) AS total
    FROM {{reported_facts}}
    GROUP BY ALL
)
SELECT *
FROM per_type PIVOT (
    max(total) FOR vehicle_type IN (
        'pedal_cycles', 'two_wheeled_motor_vehicles', 'cars_and_taxis', 'buses_and_coaches', 'lgvs',
        'hgvs_2_rigid_axle', 'hgvs_3_rigid_axle', 'hgvs_4_or_more_rigid_axle',
        'hgvs_3_or_4_articulated_axle', 'hgvs_5_articulated_axle', 'hgvs_6_articulated_axle'
    )
)
