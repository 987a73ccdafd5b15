WITH running AS (
    SELECT * EXCLUDE (count_date, hours_recorded), CAST(count_date AS DATE) AS day
    FROM permanent_counts
    WHERE count_date IS NOT NULL AND hours_recorded = 24
        AND greatest(*COLUMNS('^(?:pedal|two|cars|buses|lgvs|hgvs)')) > 0
),
daily AS (
    SELECT count_point_id, CAST(year(day) AS INT) AS year, vehicle_type, day, min(n) AS vehicles
    FROM (UNPIVOT running ON COLUMNS(* EXCLUDE (count_point_id, day)) INTO NAME vehicle_type VALUE n)
    WHERE n >= 0
    GROUP BY ALL
),
plausible AS (
    FROM daily
    QUALIFY vehicles <= 5 * median(vehicles) OVER (PARTITION BY count_point_id, year, vehicle_type) + 20
),
cells AS (
    SELECT count_point_id, year, vehicle_type, avg(vehicles) AS flow, count(*) AS days
    FROM plausible
    GROUP BY count_point_id, year, vehicle_type, month(day), dayofweek(day)
)
SELECT
    count_point_id,
    year,
    vehicle_type,
    avg(flow) AS annual_daily_flow,
    CAST(sum(days) AS BIGINT) AS days_used,
    count(*) / 84 AS coverage
FROM cells
GROUP BY ALL
