SELECT DISTINCT * FROM traffic_counts
