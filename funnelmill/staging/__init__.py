"""Per-table staging: deduplication, blank handling, label normalization and data quality flags."""
