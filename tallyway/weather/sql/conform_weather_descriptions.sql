WITH described AS (
    SELECT
        dimension_description AS description,
        lower(trim(regexp_replace(dimension_description, '[^A-Za-z0-9]+', ' ', 'g'))) AS form,
        count(*) AS lines
    FROM {{judged_weather_lines}}
    GROUP BY dimension_description
),
conditions AS (
    SELECT form AS weather_condition, sum(lines) AS its_lines
    FROM described
    WHERE form != ''
    GROUP BY form
    HAVING 100 * sum(lines) >= (SELECT count(*) FROM weather_lines)
)
SELECT description, lines, weather_condition
FROM described
LEFT JOIN conditions ON contains(' ' || form || ' ', ' ' || weather_condition || ' ')
QUALIFY row_number() OVER (
    PARTITION BY description
    ORDER BY len(string_split(weather_condition, ' ')) DESC, its_lines DESC, weather_condition
) = 1
