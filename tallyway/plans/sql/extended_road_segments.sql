SELECT *, false AS is_new FROM {{road_segments}}
UNION ALL
SELECT *, true
FROM (
    SELECT road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
    FROM count_revisions
    WHERE NOT withdrawn
    EXCEPT
    SELECT * FROM {{road_segments}}
)
