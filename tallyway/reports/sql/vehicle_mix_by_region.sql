WITH totals AS (
    SELECT region_name, year, vehicle_type, CAST(sum(vehicle_count) AS BIGINT) AS vehicle_total
    FROM {{reported_facts}}
    WHERE vehicle_count >= 0
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        vehicle_total / nullif(sum(vehicle_total) OVER (PARTITION BY region_name, year), 0) AS share
    FROM totals
)
SELECT this.*, earlier.share AS previous_share
FROM shares AS this
LEFT JOIN shares AS earlier
    ON earlier.region_name IS NOT DISTINCT FROM this.region_name
    AND earlier.vehicle_type = this.vehicle_type
    AND earlier.year = this.year - 1
