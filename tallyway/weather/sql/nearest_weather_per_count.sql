SELECT
    count_point_id, direction_of_travel, local_authoirty_ons_code, count_time,
    weather_time, description, abs(count_time - weather_time) AS gap_seconds
FROM {{timed_counts}} LEFT JOIN {{weather_matches}} USING (local_authoirty_ons_code, count_time)
