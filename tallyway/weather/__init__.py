"""Parse free-text weather reports and match them to traffic counts."""
