WITH unfit AS (
    SELECT file_name, line_no, arg_min(column_name, place) AS bad_column
    FROM {{count_line_fields}}
    WHERE filled AND NOT CASE declared
        WHEN 'int' THEN is_int
        WHEN 'bigint' THEN is_bigint
        WHEN 'timestamp' THEN is_timestamp
        ELSE true
    END
    GROUP BY ALL
)
SELECT
    file_name,
    line_no,
    raw_line,
    CASE WHEN raw_line = '' THEN 'empty' WHEN well_shaped THEN 'bad_value' ELSE 'bad_shape' END
        AS reason,
    bad_column
FROM {{split_count_lines}} LEFT JOIN unfit USING (file_name, line_no)
WHERE NOT well_shaped OR bad_column IS NOT NULL
