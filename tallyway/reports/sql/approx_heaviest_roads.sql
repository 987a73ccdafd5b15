SELECT
    road_name,
    CAST(sum(all_motor_vehicles) AS BIGINT) AS estimated_vehicles,
    CAST(sum(sum(all_motor_vehicles)) OVER () AS BIGINT) AS all_vehicles
FROM traffic_counts
WHERE road_name IS NOT NULL AND all_motor_vehicles > 0
GROUP BY road_name
QUALIFY estimated_vehicles * 200 >= all_vehicles
