SELECT
    TRY_CAST(easting AS INT) // 10000 AS cell_east,
    TRY_CAST(northing AS INT) // 10000 AS cell_north,
    CAST(year(count_date) AS INT) AS year,
    count(*) AS count_rows,
    count(DISTINCT count_point_id) AS count_points,
    avg(all_motor_vehicles) AS mean_flow,
    sum(all_hgvs) / nullif(sum(all_motor_vehicles), 0) AS hgv_share
FROM traffic_counts
WHERE count_date IS NOT NULL AND all_motor_vehicles >= 0 AND all_hgvs >= 0
    AND regexp_full_match(easting, '[0-9]{1,9}') AND regexp_full_match(northing, '[0-9]{1,9}')
GROUP BY ALL
