"""Data quality checks and the quality gate that determines whether results can be published."""
