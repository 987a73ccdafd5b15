SELECT count_point_id, direction_of_travel, count_date, hour, vehicle_type, vehicle_count
FROM {{vehicle_values}}
