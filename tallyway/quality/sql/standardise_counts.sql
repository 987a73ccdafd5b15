WITH delivered AS (
    SELECT *, coalesce(count_date IS NOT NULL AND hour BETWEEN -24 AND 47, false) AS rolls_over
    FROM traffic_counts
),
tidied AS (
    SELECT
        delivered AS was,
        count_point_id,
        nullif(upper(trim(direction_of_travel, ' ')), '') AS direction_of_travel,
        CAST(CAST(count_date AS DATE) + if(rolls_over, to_hours(hour), INTERVAL 0 HOUR) AS DATE)
            AS count_day,
        if(rolls_over, (hour % 24 + 24) % 24, hour) AS hour,
        nullif(upper(trim(local_authoirty_ons_code, ' ')), '') AS local_authoirty_ons_code,
        CASE
            WHEN regexp_full_match(road_name, ' *[A-Za-z]{1,2}[0-9]+ *')
                THEN upper(trim(road_name, ' '))
            WHEN lower(trim(road_name, ' ')) = 'unnumbered' THEN 'Unnumbered'
            ELSE nullif(trim(road_name, ' '), '')
        END AS road_name,
        nullif(upper(trim(road_category, ' ')), '') AS road_category,
        nullif(
            array_to_string(
                [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(road_type, ' '), ' ')], ' '
            ),
            ''
        ) AS road_type,
        CASE
            WHEN regexp_full_match(COLUMNS('.*_junction_road_name'), ' *[A-Za-z]{1,2}[0-9]+ *')
                THEN upper(trim(COLUMNS('.*_junction_road_name'), ' '))
            WHEN lower(trim(COLUMNS('.*_junction_road_name'), ' ')) = 'unnumbered' THEN 'Unnumbered'
            ELSE nullif(trim(COLUMNS('.*_junction_road_name'), ' '), '')
        END AS "\0",
        easting, northing, latitude, longitude,
        nullif(
            regexp_extract(
                replace(trim(COLUMNS('link_length_.*'), ' '), ',', '.'), '^[0-9]+([.][0-9]+)?$'
            ),
            ''
        ) AS "\0",
        nullif(greatest(COLUMNS('^(?:pedal|two|cars|buses|lgvs|hgvs|all).*'), -1), -1) AS "\0"
    FROM delivered
),
summed AS (
    SELECT
        *,
        CAST(hgvs_2_rigid_axle AS BIGINT) + hgvs_3_rigid_axle + hgvs_4_or_more_rigid_axle
            + hgvs_3_or_4_articulated_axle + hgvs_5_articulated_axle + hgvs_6_articulated_axle
            AS hgv_sum,
        coalesce(all_hgvs, TRY_CAST(hgv_sum AS INT)) AS hgvs,
        coalesce(all_motor_vehicles, TRY_CAST(
            hgv_sum + two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs AS INT
        )) AS motor_vehicles,
        CAST(coalesce(year(count_day), was.year) AS INT) AS year
    FROM tidied
)
SELECT
    count_point_id,
    direction_of_travel,
    year,
    CAST(count_day AS TIMESTAMP) AS count_date,
    * EXCLUDE (
        was, count_point_id, direction_of_travel, year, count_day, hgv_sum, hgvs, motor_vehicles
    ) REPLACE (hgvs AS all_hgvs, motor_vehicles AS all_motor_vehicles),
    nullif(concat_ws(
        ',',
        CASE WHEN [direction_of_travel, local_authoirty_ons_code, road_category, road_type]
            IS DISTINCT FROM [
                was.direction_of_travel, was.local_authoirty_ons_code,
                was.road_category, was.road_type
            ] THEN 'codes' END,
        CASE WHEN [road_name, start_junction_road_name, end_junction_road_name] IS DISTINCT FROM
            [was.road_name, was.start_junction_road_name, was.end_junction_road_name]
            THEN 'names' END,
        CASE WHEN count_day IS DISTINCT FROM was.count_date OR hour != was.hour THEN 'time' END,
        CASE WHEN year IS DISTINCT FROM was.year THEN 'year' END,
        CASE WHEN [link_length_km, link_length_miles] IS DISTINCT FROM
            [was.link_length_km, was.link_length_miles] THEN 'lengths' END,
        CASE WHEN least(
            was.pedal_cycles, was.two_wheeled_motor_vehicles, was.cars_and_taxis,
            was.buses_and_coaches, was.lgvs, was.hgvs_2_rigid_axle, was.hgvs_3_rigid_axle,
            was.hgvs_4_or_more_rigid_axle, was.hgvs_3_or_4_articulated_axle,
            was.hgvs_5_articulated_axle, was.hgvs_6_articulated_axle, was.all_hgvs,
            was.all_motor_vehicles
        ) < 0 THEN 'negative_counts' END,
        CASE WHEN [hgvs, motor_vehicles] IS DISTINCT FROM [all_hgvs, all_motor_vehicles]
            THEN 'totals' END
    ), '') AS repairs
FROM summed
