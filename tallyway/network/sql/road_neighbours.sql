WITH mentions AS (
    SELECT road_name, unnest([start_junction_road_name, end_junction_road_name]) AS neighbour
    FROM traffic_counts
),
one_way AS (
    SELECT *
    FROM mentions
    WHERE neighbour != road_name AND neighbour IN (SELECT road_name FROM traffic_counts)
)
SELECT road_name, neighbour FROM one_way
UNION
SELECT neighbour, road_name FROM one_way
