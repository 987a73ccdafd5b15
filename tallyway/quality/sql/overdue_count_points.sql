WITH counted AS (
    SELECT
        *,
        CAST(count_date AS DATE) AS count_day,
        max(CAST(count_date AS DATE)) OVER (PARTITION BY count_point_id) AS last_counted,
        count(*) OVER (PARTITION BY year(count_date)) AS rows_in_year
    FROM traffic_counts
    WHERE count_date IS NOT NULL AND all_motor_vehicles >= 0
),
last_season AS (
    SELECT make_date(max(year(count_date)), 12, 31) AS today
    FROM counted
    WHERE 10 * rows_in_year >= (SELECT max(rows_in_year) FROM counted)
)
SELECT
    count_point_id,
    bool_or(road_type IS NOT DISTINCT FROM 'Major') AS major,
    last_counted,
    avg(all_motor_vehicles) FILTER (count_day = last_counted) AS mean_flow,
    CAST(last_counted + to_months(if(major, 12, 36)) AS DATE) AS due,
    CAST(today - due AS INT) AS days_overdue
FROM counted, last_season
GROUP BY count_point_id, last_counted, today
HAVING days_overdue > 0
