WITH counts AS (
    SELECT
        *,
        CASE
            WHEN count_time >= epoch(TIMESTAMP '2023-01-01') THEN 3
            WHEN count_time >= epoch(TIMESTAMP '2022-01-01') THEN 2
            ELSE 1
        END AS delivery
    FROM {{timed_counts}}
),
instants AS (SELECT DISTINCT count_time AS d_time_id, delivery FROM counts),
additions AS (
    SELECT unnest([1, 2, 3]) AS delivery, 'none' AS kind, 0 AS vehicles
    UNION ALL
    SELECT delivery, 'count', 0 FROM counts
    UNION ALL
    SELECT delivery, 'time', 0 FROM {{load_time_dimension}} JOIN instants USING (d_time_id)
    UNION ALL
    SELECT min(delivery), 'road', 0
    FROM counts
    GROUP BY road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
    UNION ALL
    SELECT delivery, 'fact', vehicle_count FROM {{load_rides_facts}} JOIN instants USING (d_time_id)
)
SELECT
    delivery,
    count(*) FILTER (kind = 'count') AS count_rows,
    count(*) FILTER (kind = 'time') AS new_times,
    count(*) FILTER (kind = 'road') AS new_roads,
    count(*) FILTER (kind = 'fact') AS new_facts,
    CAST(sum(vehicles) AS BIGINT) AS vehicle_total
FROM additions
GROUP BY delivery
