SELECT *, count(*) OVER (PARTITION BY local_authoirty_ons_code) AS authority_surveys
FROM (
    SELECT
        local_authoirty_ons_code,
        count_point_id,
        CAST(count_date AS DATE) AS count_day,
        count(*) AS count_rows
    FROM traffic_counts
    WHERE count_date IS NOT NULL
    GROUP BY ALL
)
