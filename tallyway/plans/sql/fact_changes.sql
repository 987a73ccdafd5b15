-- What turns the loaded facts into new_facts, which the including query names.
WITH old_facts AS (SELECT * FROM {{load_rides_facts}}),
differing AS (
    SELECT *, 'inserted' AS side FROM (SELECT * FROM new_facts EXCEPT SELECT * FROM old_facts)
    UNION ALL
    SELECT *, 'deleted' FROM (SELECT * FROM old_facts EXCEPT SELECT * FROM new_facts)
)
SELECT * EXCLUDE (side), if(count(*) OVER fact = 2, 'updated', side) AS change
FROM differing
WINDOW fact AS (
    PARTITION BY
        d_time_id, d_vehicle_type_id,
        road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
)
QUALIFY side = 'inserted' OR count(*) OVER fact = 1
