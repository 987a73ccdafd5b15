SELECT
    row_number() OVER () AS place,
    column_name,
    CASE
        WHEN column_type = 'INTEGER' THEN 'int'
        WHEN column_type = 'VARCHAR' THEN 'string'
        ELSE lower(column_type)
    END AS declared
FROM (DESCRIBE SELECT * FROM traffic_counts)
