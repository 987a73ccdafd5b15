SELECT *, fact_description NOT IN (SELECT description FROM {{weather_descriptions}}) AS lost
FROM (
    SELECT description AS fact_description, dimension_description, count(*) AS reports
    FROM {{judged_weather_lines}}
    WHERE reason IS NULL AND description != dimension_description
    GROUP BY ALL
)
