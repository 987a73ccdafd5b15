SELECT local_authoirty_ons_code, count_time, count(*) AS count_rows
FROM {{timed_counts}}
WHERE local_authoirty_ons_code IS NOT NULL AND count_time IS NOT NULL
GROUP BY ALL
