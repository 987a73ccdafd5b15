SELECT CAST(id AS BIGINT) AS d_vehicle_type_id, vehicle_type
FROM (
    VALUES
        (1, 'pedal_cycles'),
        (2, 'two_wheeled_motor_vehicles'),
        (3, 'cars_and_taxis'),
        (4, 'buses_and_coaches'),
        (5, 'lgvs'),
        (6, 'hgvs_2_rigid_axle'),
        (7, 'hgvs_3_rigid_axle'),
        (8, 'hgvs_4_or_more_rigid_axle'),
        (9, 'hgvs_3_or_4_articulated_axle'),
        (10, 'hgvs_5_articulated_axle'),
        (11, 'hgvs_6_articulated_axle')
) AS numbered (id, vehicle_type)
