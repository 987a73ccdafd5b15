WITH tidied AS (
    SELECT
        road_name, road_category, road_type, start_junction_road_name, end_junction_road_name,
        count_point_id, count_date, hour,
        upper(trim(direction_of_travel, ' ')) AS direction,
        [if(n >= 0, n, NULL) FOR n IN [
            buses_and_coaches, hgvs_2_rigid_axle, hgvs_3_rigid_axle, hgvs_4_or_more_rigid_axle,
            hgvs_3_or_4_articulated_axle, hgvs_5_articulated_axle, hgvs_6_articulated_axle
        ]] AS heavy
    FROM traffic_counts
    WHERE count_date IS NOT NULL
),
counted_once AS (
    FROM tidied
    WHERE list_sum(heavy) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY
            road_name, road_category, road_type, start_junction_road_name, end_junction_road_name,
            count_point_id, count_date, hour, direction
        ORDER BY list_sum(heavy) DESC, heavy
    ) = 1
),
by_type AS (
    SELECT
        * EXCLUDE (count_date, hour, heavy),
        CAST(year(count_date) AS INT) AS year,
        unnest(CAST([2.6, 0.4, 2.3, 3.0, 1.7, 2.9, 3.7] AS DOUBLE[])) AS wear,
        unnest(heavy) AS n
    FROM counted_once
),
type_means AS (
    SELECT * EXCLUDE (n), count(*) AS hours, avg(n) AS mean FROM by_type GROUP BY ALL
),
by_direction AS (
    SELECT * EXCLUDE (wear, mean), sum(mean) AS vehicles, sum(mean * wear) AS axles
    FROM type_means
    GROUP BY ALL
),
by_point AS (
    SELECT
        * EXCLUDE (direction, hours, vehicles, axles),
        CAST(least(greatest(count(direction), 1), 2) AS INT) AS ways,
        sum(hours) AS hours,
        avg(vehicles) AS vehicles,
        avg(axles) AS axles
    FROM by_direction
    GROUP BY ALL
)
SELECT
    * EXCLUDE (count_point_id, ways, hours, vehicles, axles),
    max(ways) AS directions,
    CAST(sum(hours) AS BIGINT) AS hours_counted,
    avg(vehicles * ways) AS heavy_vehicles_per_hour,
    avg(axles * ways) AS standard_axles_per_hour
FROM by_point
GROUP BY ALL
