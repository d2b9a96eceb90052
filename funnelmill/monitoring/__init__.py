"""Source monitoring: freshness, volume and data quality checks."""
