WITH RECURSIVE edges AS (SELECT * FROM {{road_neighbours}}),
reached (origin, road_name) AS (
    SELECT DISTINCT road_name, road_name FROM traffic_counts WHERE road_name IS NOT NULL
    UNION
    SELECT origin, neighbour FROM reached JOIN edges USING (road_name) WHERE origin < neighbour
),
members AS (SELECT road_name, min(origin) AS component FROM reached GROUP BY road_name)
SELECT
    road_name,
    (SELECT count(*) FROM edges WHERE edges.road_name = members.road_name) AS neighbours,
    component,
    count(*) OVER (PARTITION BY component) AS component_size
FROM members
