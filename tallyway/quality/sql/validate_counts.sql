WITH summed AS (
    SELECT
        *,
        CAST(hgvs_2_rigid_axle AS BIGINT) + hgvs_3_rigid_axle + hgvs_4_or_more_rigid_axle
            + hgvs_3_or_4_articulated_axle + hgvs_5_articulated_axle + hgvs_6_articulated_axle
            AS hgvs
    FROM {{timed_counts}}
),
judged AS (
    SELECT
        count_point_id, direction_of_travel, count_date, hour,
        direction_of_travel IS NULL OR count_date IS NULL OR hour IS NULL
            OR local_authoirty_ons_code IS NULL OR road_name IS NULL AS missing_field,
        hour < 0 OR hour > 23 AS bad_hour,
        year != year(count_date) AS wrong_year,
        list_count(vehicle_counts) < 11 AS missing_count,
        least(list_min(vehicle_counts), all_hgvs, all_motor_vehicles) < 0 AS negative_count,
        all_hgvs != hgvs AS hgv_total,
        all_motor_vehicles
            != hgvs + two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs
            AS motor_total,
        local_authoirty_ons_code IS NOT NULL AND local_authoirty_ons_code
            NOT IN (SELECT local_authority_ons_code FROM local_authorities) AS unknown_authority
    FROM summed
)
SELECT count_point_id, direction_of_travel, count_date, hour, rule
FROM judged UNPIVOT (
    broken FOR rule IN (
        missing_field, bad_hour, wrong_year, missing_count,
        negative_count, hgv_total, motor_total, unknown_authority
    )
)
WHERE broken
