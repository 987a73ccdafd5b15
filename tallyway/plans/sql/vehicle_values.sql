SELECT * EXCLUDE (vehicle_counts)
FROM (
    SELECT *, unnest(vehicle_counts) AS vehicle_count, unnest(range(1, 12)) AS d_vehicle_type_id
    FROM {{timed_counts}}
)
JOIN {{vehicle_types}} USING (d_vehicle_type_id)
