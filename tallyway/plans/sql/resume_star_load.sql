SELECT
    table_name,
    row_count,
    CASE
        WHEN table_name IN ('d_region_authority', 'd_time') THEN 1
        WHEN table_name = 'f_rides' THEN 3
        ELSE 2
    END AS finished_in_run
FROM {{load_star_schema}}
