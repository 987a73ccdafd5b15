WITH flows AS (SELECT *, hour AS known_hour FROM {{hourly_flows}}),
all_hours AS (
    SELECT
        count_point_id,
        direction_of_travel,
        count_day,
        CAST(unnest(generate_series(min(hour), max(hour))) AS INT) AS hour
    FROM flows
    GROUP BY count_point_id, direction_of_travel, count_day
),
flanked AS (
    SELECT
        *,
        last_value(known_hour IGNORE NULLS) OVER upwards AS hour_before,
        last_value(flow IGNORE NULLS) OVER upwards AS flow_before,
        last_value(known_hour IGNORE NULLS) OVER downwards AS hour_after,
        last_value(flow IGNORE NULLS) OVER downwards AS flow_after
    FROM all_hours LEFT JOIN flows USING (count_point_id, direction_of_travel, count_day, hour)
    WINDOW
        upwards AS (PARTITION BY count_point_id, direction_of_travel, count_day ORDER BY hour),
        downwards AS (
            PARTITION BY count_point_id, direction_of_travel, count_day ORDER BY hour DESC
        )
)
SELECT
    count_point_id,
    direction_of_travel,
    count_day,
    hour,
    coalesce(
        flow,
        flow_before + (hour - hour_before) / (hour_after - hour_before) * (flow_after - flow_before)
    ) AS flow,
    known_hour IS NULL AS filled
FROM flanked
