WITH winners AS (
    SELECT
        *,
        (
            SELECT sum(if(c.all_motor_vehicles > 0, c.all_motor_vehicles, 0))
            FROM traffic_counts AS c
            WHERE c.count_point_id = r.count_point_id
                AND c.direction_of_travel IS NOT DISTINCT FROM r.direction_of_travel
                AND c.count_date IS NOT DISTINCT FROM r.count_date
                AND c.hour IS NOT DISTINCT FROM r.hour
        ) AS replaced
    FROM count_revisions AS r
    QUALIFY row_number() OVER (
        PARTITION BY count_point_id, direction_of_travel, count_date, hour
        ORDER BY received_at DESC, revision_id DESC
    ) = 1
)
SELECT
    local_authoirty_ons_code,
    CAST(year(count_date) AS INT) AS year,
    count(replaced) FILTER (NOT withdrawn) AS corrected,
    count(*) FILTER (NOT withdrawn AND replaced IS NULL) AS added,
    count(replaced) FILTER (withdrawn) AS withdrawn,
    count(*) FILTER (withdrawn AND replaced IS NULL) AS void,
    CAST(coalesce(sum(replaced), 0) AS BIGINT) AS vehicles_removed,
    CAST(sum(if(NOT withdrawn AND all_motor_vehicles > 0, all_motor_vehicles, 0)) AS BIGINT)
        AS vehicles_added,
    avg(CAST(received_at AS DATE) - CAST(count_date AS DATE)) AS mean_delay_days
FROM winners
GROUP BY local_authoirty_ons_code, year(count_date)
