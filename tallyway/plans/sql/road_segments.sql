SELECT DISTINCT
    road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
FROM traffic_counts
