SELECT *
FROM {{rides_facts_with_minor_roads}}
WHERE road_name IS NOT NULL AND road_category IS NOT NULL AND road_type IS NOT NULL
    AND start_junction_road_name IS NOT NULL AND end_junction_road_name IS NOT NULL
