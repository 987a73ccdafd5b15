SELECT
    road_category,
    hour,
    count(*) AS count_rows,
    quantile_cont(all_motor_vehicles, 0.5) AS p50,
    quantile_cont(all_motor_vehicles, 0.85) AS p85,
    quantile_cont(all_motor_vehicles, 0.99) AS p99,
    max(all_motor_vehicles) AS highest
FROM traffic_counts
WHERE hour BETWEEN 0 AND 23 AND all_motor_vehicles >= 0
GROUP BY ALL
