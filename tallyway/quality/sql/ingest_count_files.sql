WITH accepted AS (
    SELECT
        file_name,
        list_transform(
            fields,
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-3], '""', '"'), left(f, -1)), '')
        ) AS f
    FROM {{split_count_lines}} ANTI JOIN {{quarantine_count_lines}} USING (file_name, line_no)
)
SELECT
    file_name,
    CAST(f[1] AS BIGINT) AS count_point_id,
    f[2] AS direction_of_travel,
    CAST(f[3] AS INT) AS year,
    CAST(f[4] AS TIMESTAMP) AS count_date,
    CAST(f[5] AS INT) AS hour,
    f[6] AS local_authoirty_ons_code,
    f[7] AS road_name,
    f[8] AS road_category,
    f[9] AS road_type,
    f[10] AS start_junction_road_name,
    f[11] AS end_junction_road_name,
    f[12] AS easting,
    f[13] AS northing,
    f[14] AS latitude,
    f[15] AS longitude,
    f[16] AS link_length_km,
    f[17] AS link_length_miles,
    CAST(f[18] AS INT) AS pedal_cycles,
    CAST(f[19] AS INT) AS two_wheeled_motor_vehicles,
    CAST(f[20] AS INT) AS cars_and_taxis,
    CAST(f[21] AS INT) AS buses_and_coaches,
    CAST(f[22] AS INT) AS lgvs,
    CAST(f[23] AS INT) AS hgvs_2_rigid_axle,
    CAST(f[24] AS INT) AS hgvs_3_rigid_axle,
    CAST(f[25] AS INT) AS hgvs_4_or_more_rigid_axle,
    CAST(f[26] AS INT) AS hgvs_3_or_4_articulated_axle,
    CAST(f[27] AS INT) AS hgvs_5_articulated_axle,
    CAST(f[28] AS INT) AS hgvs_6_articulated_axle,
    CAST(f[29] AS INT) AS all_hgvs,
    CAST(f[30] AS INT) AS all_motor_vehicles
FROM accepted
