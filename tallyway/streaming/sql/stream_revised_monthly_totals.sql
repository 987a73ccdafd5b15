SELECT
    local_authoirty_ons_code,
    CAST(date_trunc('month', count_date) AS DATE) AS month_start,
    count(*) AS count_rows,
    count(revision_id) AS revised_rows,
    CAST(coalesce(sum(all_motor_vehicles) FILTER (all_motor_vehicles >= 0), 0) AS BIGINT)
        AS vehicle_total
FROM {{upsert_count_revisions}}
GROUP BY ALL
