WITH new_facts AS (SELECT * FROM {{revised_rides_facts}})
SELECT * FROM {{fact_changes}}
