SELECT
    * EXCLUDE (n),
    CAST(sum(n) OVER observation AS BIGINT) AS copies,
    count(*) OVER observation AS versions
FROM (SELECT *, count(*) AS n FROM traffic_counts GROUP BY ALL) AS whole_row
WINDOW observation AS (PARTITION BY count_point_id, direction_of_travel, count_date, hour)
QUALIFY row_number() OVER (observation ORDER BY all_motor_vehicles DESC NULLS LAST, whole_row) = 1
