WITH revised AS (SELECT * EXCLUDE (revision_id) FROM {{upsert_count_revisions}})
SELECT *
FROM (WITH traffic_counts AS (SELECT * FROM revised) SELECT * FROM {{load_rides_facts}})
