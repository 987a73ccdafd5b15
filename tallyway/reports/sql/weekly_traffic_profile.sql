WITH used AS (
    SELECT *, avg(vehicle_count) OVER (PARTITION BY road_category, vehicle_type) AS overall
    FROM {{reported_facts}}
    WHERE vehicle_count >= 0
)
SELECT
    road_category,
    vehicle_type,
    CAST(dayofweek(counted_at) AS INT) AS dayofweek,
    CAST(hour(counted_at) AS INT) AS hour,
    count(*) AS fact_rows,
    avg(vehicle_count) AS mean_count,
    avg(vehicle_count) / nullif(max(overall), 0) AS relative_level
FROM used
GROUP BY ALL
