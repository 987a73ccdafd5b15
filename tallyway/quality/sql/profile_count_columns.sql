WITH frequencies AS (
    SELECT column_name, content, count(*) AS n
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM traffic_counts)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
measured AS (
    SELECT
        *,
        CASE declared
            WHEN 'string' THEN length(content)
            WHEN 'timestamp' THEN CAST(floor(epoch(TRY_CAST(content AS TIMESTAMP))) AS BIGINT)
            ELSE TRY_CAST(content AS BIGINT)
        END AS measure
    FROM {{count_columns}} LEFT JOIN frequencies USING (column_name)
)
SELECT
    column_name,
    coalesce(max(n) FILTER (content IS NULL), 0) AS null_count,
    count(content) AS distinct_count,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count,
    min(measure) AS low,
    max(measure) AS high
FROM measured
GROUP BY column_name
