"""Data quality checks and cleaning for raw counts before they are loaded."""
