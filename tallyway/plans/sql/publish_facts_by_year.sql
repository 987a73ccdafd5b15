SELECT
    CAST(year(make_timestamp(d_time_id * 1000000)) AS INT) AS year,
    CAST(month(make_timestamp(d_time_id * 1000000)) AS INT) AS month,
    count(*) AS fact_rows,
    count(DISTINCT [
        road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
    ]) AS roads,
    count(DISTINCT description) AS descriptions,
    CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS vehicle_total
FROM {{load_rides_facts}}
GROUP BY ALL
