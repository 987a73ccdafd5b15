SELECT
    count_time AS d_time_id,
    min(year) AS year,
    CAST(month(make_timestamp(count_time * 1000000)) AS INT) AS month,
    CAST(day(make_timestamp(count_time * 1000000)) AS INT) AS day,
    hour,
    CAST(dayofweek(make_timestamp(count_time * 1000000)) AS INT) AS dayofweek
FROM {{timed_counts}}
WHERE count_time IS NOT NULL
GROUP BY count_date, hour, count_time
