WITH encoded AS (
    SELECT
        *,
        list_transform(
            [road_name, road_category, road_type, start_junction_road_name, end_junction_road_name],
            lambda part: coalesce('v' || length(part) || ':' || part, 'n')
        ) AS parts
    FROM {{road_segments}}
)
SELECT
    CAST('0x' || left(md5(array_to_string(parts, '|')), 15) AS BIGINT) AS d_road_id,
    * EXCLUDE (parts)
FROM encoded
