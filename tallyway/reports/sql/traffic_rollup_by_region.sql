SELECT
    CAST(bit_count(grouping(year, region_name, local_authoirty_ons_code)) AS INT) AS level,
    year,
    region_name,
    local_authoirty_ons_code,
    count(*) AS fact_rows,
    CAST(sum(vehicle_count) AS BIGINT) AS vehicle_total
FROM {{reported_facts}}
WHERE vehicle_count >= 0
GROUP BY ROLLUP (year, region_name, local_authoirty_ons_code)
HAVING count(*) > 0
