WITH winners AS (
    SELECT *
    FROM count_revisions
    QUALIFY row_number() OVER (
        PARTITION BY count_point_id, direction_of_travel, count_date, hour
        ORDER BY received_at DESC, revision_id DESC
    ) = 1
)
SELECT c.*, CAST(NULL AS BIGINT) AS revision_id
FROM traffic_counts AS c
ANTI JOIN winners AS w
    ON c.count_point_id = w.count_point_id
    AND c.direction_of_travel IS NOT DISTINCT FROM w.direction_of_travel
    AND c.count_date IS NOT DISTINCT FROM w.count_date
    AND c.hour IS NOT DISTINCT FROM w.hour
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, withdrawn) FROM winners WHERE NOT withdrawn
