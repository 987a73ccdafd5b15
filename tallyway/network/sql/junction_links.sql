SELECT DISTINCT
    list_sort([road_name, start_junction_road_name]) AS one_end,
    list_sort([road_name, end_junction_road_name]) AS other_end,
    TRY_CAST(link_length_km AS DOUBLE) AS km,
    road_category IS NOT DISTINCT FROM 'TM' AS motorway
FROM traffic_counts
WHERE road_name IS NOT NULL
    AND start_junction_road_name IS NOT NULL AND end_junction_road_name IS NOT NULL
    AND regexp_full_match(link_length_km, '[0-9]+([.][0-9]+)?')
