WITH measured AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(link_length_km, '[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(link_length_km AS DOUBLE) END AS km
    FROM (SELECT DISTINCT * FROM traffic_counts)
    WHERE count_date IS NOT NULL AND all_motor_vehicles >= 0 AND all_hgvs >= 0
)
SELECT
    local_authoirty_ons_code,
    CAST(year(count_date) AS INT) AS year,
    road_category,
    count(km) AS measured_rows,
    count(*) - count(km) AS unmeasured_rows,
    sum(all_motor_vehicles * km) AS vehicle_km,
    sum(all_hgvs * km) AS hgv_km
FROM measured
GROUP BY ALL
