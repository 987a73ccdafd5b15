WITH levels AS (
    SELECT
        count_point_id,
        direction_of_travel,
        hour,
        CAST(year(count_day) AS INT) AS year,
        avg(flow) AS level
    FROM {{hourly_flows}}
    GROUP BY ALL
),
authorities AS (
    SELECT count_point_id, min(local_authoirty_ons_code) AS local_authoirty_ons_code
    FROM traffic_counts
    GROUP BY count_point_id
)
SELECT
    local_authoirty_ons_code,
    this.year,
    count(*) AS slots,
    sum(this.level) AS current_level,
    sum(earlier.level) AS previous_level,
    sum(this.level) / nullif(sum(earlier.level), 0) AS growth_factor
FROM levels AS this
JOIN levels AS earlier USING (count_point_id, direction_of_travel, hour)
JOIN authorities USING (count_point_id)
WHERE earlier.year = this.year - 1
GROUP BY ALL
