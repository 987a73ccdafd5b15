"""Traffic reports built from the fact table and the raw counts."""
