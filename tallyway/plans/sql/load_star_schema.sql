SELECT
    'd_region_authority' AS table_name,
    count(*) AS row_count,
    count(DISTINCT local_authority_ons_code) AS key_count,
    CAST(NULL AS BIGINT) AS vehicle_total
FROM {{load_region_authority_dimension}}
UNION ALL
SELECT 'd_time', count(*), count(DISTINCT d_time_id), NULL FROM {{load_time_dimension}}
UNION ALL
SELECT 'd_road', count(*), count(*), NULL FROM {{road_segments}}
UNION ALL
SELECT 'd_vehicle_type', count(*), count(*), NULL FROM {{vehicle_types}}
UNION ALL
SELECT 'd_weather', count(*), count(*), NULL FROM {{weather_descriptions}}
UNION ALL
SELECT 'f_rides', count(*), count(*) // 11, CAST(coalesce(sum(vehicle_count), 0) AS BIGINT)
FROM {{load_rides_facts}}
