WITH points AS (
    SELECT
        count_point_id,
        min({'x': TRY_CAST(easting AS BIGINT), 'y': TRY_CAST(northing AS BIGINT)}) FILTER (
            regexp_full_match(easting, '[0-9]{1,9}') AND regexp_full_match(northing, '[0-9]{1,9}')
        ) AS spot,
        bool_or(road_type IS NOT DISTINCT FROM 'Major') AS major
    FROM traffic_counts
    GROUP BY count_point_id
    HAVING spot IS NOT NULL
),
nearest AS (
    SELECT
        a.count_point_id,
        b.count_point_id AS major_point_id,
        sqrt(pow(a.spot.x - b.spot.x, 2) + pow(a.spot.y - b.spot.y, 2)) AS distance_m
    FROM points AS a JOIN points AS b ON b.spot.x BETWEEN a.spot.x - 2000 AND a.spot.x + 2000
    WHERE b.major AND distance_m <= 2000
    QUALIFY row_number() OVER (
        PARTITION BY a.count_point_id ORDER BY distance_m, major_point_id
    ) = 1
)
SELECT count_point_id, major_point_id, distance_m
FROM points LEFT JOIN nearest USING (count_point_id)
WHERE NOT major
