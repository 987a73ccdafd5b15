SELECT
    CAST(grouping(description, road_category, vehicle_type) AS INT) AS level,
    description,
    road_category,
    vehicle_type,
    count(*) AS fact_rows,
    CAST(sum(vehicle_count) AS BIGINT) AS vehicle_total,
    avg(vehicle_count) AS mean_count
FROM {{reported_facts}}
WHERE vehicle_count >= 0
GROUP BY CUBE (description, road_category, vehicle_type)
HAVING count(*) > 0
