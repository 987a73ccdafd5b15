WITH cells AS (
    SELECT file_name, line_no, unnest(fields) AS field, unnest(range(1, 31)) AS place
    FROM {{split_count_lines}}
    WHERE well_shaped
),
texts AS (
    SELECT *, if(field LIKE '"%', replace(field[2:-3], '""', '"'), left(field, -1)) AS content
    FROM cells
)
SELECT
    file_name,
    line_no,
    place,
    column_name,
    declared,
    content != '' AS filled,
    regexp_full_match(content, '[+-]?[0-9]+') AND TRY_CAST(content AS INT) IS NOT NULL AS is_int,
    regexp_full_match(content, '[+-]?[0-9]+') AND TRY_CAST(content AS BIGINT) IS NOT NULL
        AS is_bigint,
    regexp_full_match(content, '[+-]?[0-9]+([.][0-9]+)?') AS is_double,
    regexp_full_match(content, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?')
        AND TRY_CAST(content AS TIMESTAMP) IS NOT NULL AS is_timestamp
FROM texts JOIN {{count_columns}} USING (place)
