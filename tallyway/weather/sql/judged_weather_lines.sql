WITH pieces AS (
    SELECT
        value,
        string_split(value, ' ') AS tokens,
        string_split(value, ':') AS fields,
        string_split(rtrim(value, ':'), ':')[-1] AS last_field
    FROM weather_lines
)
SELECT
    value,
    tokens[5] AS ons,
    CAST(epoch(try_strptime(tokens[7] || ' ' || tokens[9], '%d/%m/%Y %H:%M')) AS BIGINT)
        AS weather_time,
    trim(fields[3], ' ') AS description,
    regexp_replace(last_field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dimension_description,
    CASE
        WHEN len(tokens) < 9 THEN 'too_short'
        WHEN NOT regexp_full_match(tokens[7], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            OR try_strptime(tokens[7], '%d/%m/%Y') IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(tokens[9], '([01][0-9]|2[0-3]):[0-5][0-9]') THEN 'bad_time'
        WHEN len(fields) < 3 THEN 'no_description'
    END AS reason
FROM pieces
