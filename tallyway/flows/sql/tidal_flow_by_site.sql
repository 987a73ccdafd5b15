WITH peaks AS (
    SELECT
        count_point_id,
        count_day,
        direction_of_travel,
        CAST(sum(flow) FILTER (hour < 12) AS BIGINT) AS am,
        CAST(sum(flow) FILTER (hour > 12) AS BIGINT) AS pm
    FROM {{hourly_flows}}
    WHERE hour IN (7, 8, 9, 16, 17, 18)
    GROUP BY count_point_id, count_day, direction_of_travel
    HAVING count(*) = 6
    QUALIFY count(*) OVER (PARTITION BY count_point_id, count_day) = 2
)
SELECT
    count_point_id,
    count_day,
    a.direction_of_travel AS direction_a,
    b.direction_of_travel AS direction_b,
    a.am AS am_a,
    b.am AS am_b,
    a.pm AS pm_a,
    b.pm AS pm_b,
    (a.am > b.am AND a.pm < b.pm) OR (a.am < b.am AND a.pm > b.pm) AS tidal
FROM peaks AS a JOIN peaks AS b USING (count_point_id, count_day)
WHERE a.direction_of_travel < b.direction_of_travel
