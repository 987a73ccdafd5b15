WITH inferred AS (
    SELECT
        file_name,
        column_name,
        declared,
        count(*) FILTER (filled) AS n,
        CASE
            WHEN bool_and(is_int) FILTER (filled) THEN 'int'
            WHEN bool_and(is_bigint) FILTER (filled) THEN 'bigint'
            WHEN bool_and(is_double) FILTER (filled) THEN 'double'
            WHEN bool_and(is_timestamp) FILTER (filled) THEN 'timestamp'
            WHEN bool_or(filled) THEN 'string'
        END AS inferred_type
    FROM {{count_line_fields}}
    GROUP BY file_name, column_name, declared
)
SELECT
    file_name,
    column_name,
    n AS filled,
    inferred_type,
    inferred_type IS NULL OR declared IN (inferred_type, 'string')
        OR (inferred_type = 'int' AND declared = 'bigint') AS fits
FROM inferred
