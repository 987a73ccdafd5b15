SELECT
    CAST(make_timestamp(d_time_id * 1000000) AS DATE) AS count_day,
    local_authoirty_ons_code,
    d_vehicle_type_id,
    count(*) AS road_hours,
    CAST(sum(vehicle_count) AS BIGINT) AS vehicle_total,
    max(vehicle_count) AS highest
FROM {{load_rides_facts}}
WHERE vehicle_count >= 0
GROUP BY ALL
