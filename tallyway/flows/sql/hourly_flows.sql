SELECT
    count_point_id,
    direction_of_travel,
    CAST(count_date AS DATE) AS count_day,
    hour,
    date_diff('day', DATE '1970-01-01', CAST(count_date AS DATE)) * 24 + hour AS clock_hour,
    max(all_motor_vehicles) AS flow
FROM traffic_counts
WHERE direction_of_travel IS NOT NULL AND count_date IS NOT NULL
    AND hour BETWEEN 0 AND 23 AND all_motor_vehicles >= 0
GROUP BY ALL
