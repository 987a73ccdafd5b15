WITH stretches AS (
    SELECT *, CAST(flow AS BIGINT) + lead(flow) OVER site + lead(flow, 2) OVER site AS total
    FROM {{hourly_flows}}
    WINDOW site AS (PARTITION BY count_point_id, direction_of_travel ORDER BY clock_hour)
    QUALIFY lead(clock_hour, 2) OVER site = clock_hour + 2
)
SELECT
    count_point_id,
    direction_of_travel,
    count(*) AS periods,
    max(total) AS peak_total,
    first(count_day ORDER BY total DESC, clock_hour) AS start_day,
    first(hour ORDER BY total DESC, clock_hour) AS start_hour
FROM stretches
GROUP BY ALL
