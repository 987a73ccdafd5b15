-- Roads and descriptions stand for their ids, which correspond to them one to one.
WITH facts AS (SELECT * FROM {{load_rides_facts}}),
used AS (
    SELECT 'd_region_authority' AS dimension, [local_authoirty_ons_code] AS id FROM facts
    UNION ALL SELECT 'd_time', [CAST(d_time_id AS VARCHAR)] FROM facts
    UNION ALL SELECT 'd_vehicle_type', [CAST(d_vehicle_type_id AS VARCHAR)] FROM facts
    UNION ALL SELECT 'd_weather', [description] FROM facts
    UNION ALL SELECT
        'd_road',
        [road_name, road_category, road_type, start_junction_road_name, end_junction_road_name]
    FROM facts
),
held AS (
    SELECT 'd_region_authority' AS dimension, [local_authority_ons_code] AS id
    FROM {{load_region_authority_dimension}}
    UNION ALL SELECT 'd_time', [CAST(d_time_id AS VARCHAR)] FROM {{load_time_dimension}}
    UNION ALL SELECT 'd_vehicle_type', [CAST(d_vehicle_type_id AS VARCHAR)] FROM {{vehicle_types}}
    UNION ALL SELECT 'd_weather', [description] FROM {{weather_descriptions}}
    UNION ALL SELECT
        'd_road',
        [road_name, road_category, road_type, start_junction_road_name, end_junction_road_name]
    FROM {{road_segments}}
),
per_key AS (
    SELECT *
    FROM (SELECT dimension, id, count(*) AS uses FROM used GROUP BY ALL)
    FULL JOIN (SELECT dimension, id, count(*) AS holders FROM held GROUP BY ALL)
        USING (dimension, id)
),
dimensions AS (
    SELECT unnest(['d_region_authority', 'd_time', 'd_road', 'd_vehicle_type', 'd_weather'])
        AS dimension
)
SELECT
    dimension,
    CAST(coalesce(sum(uses) FILTER (holders IS NULL), 0) AS BIGINT) AS orphan_facts,
    count(*) FILTER (holders > 1) AS repeated_keys,
    count(holders) FILTER (uses IS NULL) AS unused_keys,
    CAST(coalesce(sum(uses * holders), 0) AS BIGINT) AS joined_rows
FROM dimensions LEFT JOIN per_key USING (dimension)
GROUP BY dimension
