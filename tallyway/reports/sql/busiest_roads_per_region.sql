WITH segments AS (
    SELECT
        region_name,
        year,
        road_name, road_category, road_type, start_junction_road_name, end_junction_road_name,
        count(DISTINCT d_time_id) AS hours_counted,
        CAST(sum(vehicle_count) AS BIGINT) AS vehicle_total,
        sum(vehicle_count) / count(DISTINCT d_time_id) AS vehicles_per_hour
    FROM {{reported_facts}}
    WHERE vehicle_count >= 0
    GROUP BY ALL
)
SELECT
    region_name,
    year,
    CAST(row_number() OVER (
        PARTITION BY region_name, year
        ORDER BY
            vehicles_per_hour DESC,
            road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
    ) AS INT) AS rank,
    * EXCLUDE (region_name, year)
FROM segments
QUALIFY rank <= 10
