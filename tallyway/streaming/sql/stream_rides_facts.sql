SELECT * FROM {{load_rides_facts}}
