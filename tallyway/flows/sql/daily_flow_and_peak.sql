SELECT
    count_point_id,
    direction_of_travel,
    count_day,
    CAST(count(*) AS INT) AS hours_counted,
    CAST(sum(flow) AS BIGINT) AS total_flow,
    CASE WHEN count(*) FILTER (hour BETWEEN 7 AND 18) = 12
        THEN CAST(sum(flow) FILTER (hour BETWEEN 7 AND 18) AS BIGINT) END AS flow_12h,
    first(hour ORDER BY flow DESC, hour) AS peak_hour,
    max(flow) AS peak_flow
FROM {{hourly_flows}}
GROUP BY count_point_id, direction_of_travel, count_day
