WITH compared AS (
    SELECT *, avg(flow) OVER slot AS baseline
    FROM {{hourly_flows}}
    WINDOW slot AS (PARTITION BY count_point_id, direction_of_travel, hour)
    QUALIFY count(*) OVER slot >= 2
)
SELECT
    CAST(month(count_day) AS INT) AS month,
    CAST(dayofweek(count_day) AS INT) AS dayofweek,
    count(*) AS flows,
    count(DISTINCT count_point_id) AS count_points,
    sum(flow) / nullif(sum(baseline), 0) AS factor
FROM compared
GROUP BY ALL
