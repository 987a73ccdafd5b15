WITH centred AS (
    SELECT *, median(flow) OVER (PARTITION BY count_point_id, direction_of_travel) AS median_flow
    FROM {{hourly_flows}}
)
SELECT
    count_point_id, direction_of_travel, count_day, hour, flow, median_flow,
    median(abs(flow - median_flow)) OVER site AS spread
FROM centred
WINDOW site AS (PARTITION BY count_point_id, direction_of_travel)
QUALIFY count(*) OVER site >= 12 AND spread > 0 AND abs(flow - median_flow) > 10 * spread
