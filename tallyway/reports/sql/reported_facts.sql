WITH regions AS (
    SELECT local_authority_ons_code AS local_authoirty_ons_code, min(region_name) AS region_name
    FROM {{load_region_authority_dimension}}
    GROUP BY local_authority_ons_code
)
SELECT
    *,
    make_timestamp(d_time_id * 1000000) AS counted_at,
    CAST(year(make_timestamp(d_time_id * 1000000)) AS INT) AS year
FROM {{load_rides_facts}}
JOIN {{vehicle_types}} USING (d_vehicle_type_id)
LEFT JOIN regions USING (local_authoirty_ons_code)
