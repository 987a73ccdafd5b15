-- A field is enclosed in quotes, or bare with any quotes in pairs. A line is well quoted if
-- such fields make up all of it.
WITH split AS (
    SELECT
        *,
        regexp_extract_all(
            raw_line || ',', '("([^"]|"")*"|[^,"]+("[^,"]*"[^,"]*)*)?,'
        ) AS fields
    FROM count_file_lines
    WHERE file_name LIKE 'mainData%.csv' AND line_no > 1
)
SELECT *, len(fields) = 30 AND array_to_string(fields, '') = raw_line || ',' AS well_shaped
FROM split
