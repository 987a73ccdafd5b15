WITH numbered AS (
    SELECT
        *,
        clock_hour - row_number() OVER (
            PARTITION BY count_point_id, direction_of_travel, flow ORDER BY clock_hour
        ) AS run
    FROM {{hourly_flows}}
)
SELECT
    count_point_id,
    direction_of_travel,
    min(count_day) AS start_day,
    arg_min(hour, clock_hour) AS start_hour,
    CAST(count(*) AS INT) AS hours,
    flow
FROM numbered
GROUP BY count_point_id, direction_of_travel, flow, run
HAVING count(*) >= 4
