WITH votes AS (
    SELECT
        count_point_id,
        CAST(count_date AS DATE) AS count_day,
        struct_pack(
            local_authoirty_ons_code,
            road_name, road_category, road_type, start_junction_road_name, end_junction_road_name
        ) AS state,
        count(*) AS n
    FROM traffic_counts
    WHERE count_date IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT *
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY count_point_id, count_day ORDER BY n DESC, state) = 1
),
marked AS (
    SELECT
        *,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY count_point_id ORDER BY count_day)
            AS changed
    FROM daily
),
numbered AS (
    SELECT
        *,
        CAST(count_if(changed) OVER (PARTITION BY count_point_id ORDER BY count_day) AS INT)
            AS version
    FROM marked
),
versions AS (
    SELECT count_point_id, version, state, min(count_day) AS valid_from, count(*) AS days_counted
    FROM numbered
    GROUP BY ALL
)
SELECT
    count_point_id,
    version,
    state.*,
    valid_from,
    lead(valid_from) OVER (PARTITION BY count_point_id ORDER BY version) AS valid_to,
    days_counted
FROM versions
